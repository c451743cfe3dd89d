WITH covered AS (
    SELECT vehicle_id, reading_ms::HUGEINT AS from_ms, least(ms_after, from_ms + 600000) AS until_ms,
           from_ms // 86400000 - (from_ms % 86400000 < 0)::INT AS day_no, (day_no + 1) * 86400000 AS midnight
    FROM timed_events WHERE acc_status = 1
), split AS (
    SELECT vehicle_id, day_no, least(until_ms, midnight) - from_ms AS ms FROM covered
    UNION ALL
    SELECT vehicle_id, day_no + 1, until_ms - midnight FROM covered
)
SELECT vehicle_id, DATE '1970-01-01' + try_cast(day_no AS INT) AS usage_date, sum(ms)::BIGINT AS online_ms
FROM split WHERE ms > 0 GROUP BY ALL
