WITH placed AS (
    SELECT vehicle_id, metric_code, reading_value,
           (floor(msg_ms / 300000)::BIGINT - unnest([0, 1, 2])) * 300000 AS window_start_ms
    FROM summed
)
SELECT vehicle_id, metric_code, window_start_ms, count(*) AS n_readings, avg(reading_value) AS mean_value,
       min(reading_value) AS lowest, max(reading_value) AS highest
FROM placed GROUP BY ALL
