WITH instants AS (
    SELECT *, (reading_ms::HUGEINT // 60000 + (reading_ms % 60000 > 0)::INT + unnest(range(10))) * 60000 AS minute
    FROM timed_events WHERE acc_status = 1
)
SELECT fleet_id, try_cast(minute AS BIGINT) AS minute_ms, count(DISTINCT vehicle_id) AS n_online
FROM instants LEFT JOIN vehicles USING (vehicle_id)
WHERE (ms_after IS NULL OR ms_after > minute) AND minute_ms IS NOT NULL
GROUP BY ALL
