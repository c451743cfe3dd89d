WITH expired AS (
    SELECT msg_partition, msg_offset FROM messages
    QUALIFY window_start_ms + 60000 + 86400000 <= max(msg_ms) OVER (
        PARTITION BY msg_partition ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT vehicle_id, metric_code, window_start_ms, sum(reading_value) AS total, count(*) AS n_readings
FROM summed ANTI JOIN expired USING (msg_partition, msg_offset) GROUP BY ALL
