WITH own AS (
    SELECT vehicle_id, metric_code,
           floor(if(abs(reading_ms::HUGEINT - msg_ms) <= 86400000, reading_ms, msg_ms) / 60000)::BIGINT * 60000
               AS window_start_ms,
           sum(reading_value) AS total, count(*) AS n
    FROM summed GROUP BY 1, 2, 3
), recorded AS (
    SELECT vehicle_id, metric_code, window_start_ms, sum(reading_value) AS total, count(*) AS n FROM summed GROUP BY ALL
)
SELECT vehicle_id, metric_code, window_start_ms,
       coalesce(own.total, 0) AS own_total, coalesce(own.n, 0) AS own_count,
       coalesce(recorded.total, 0) AS record_total, coalesce(recorded.n, 0) AS record_count
FROM own FULL JOIN recorded USING (vehicle_id, metric_code, window_start_ms)
