WITH resends AS (
    SELECT msg_partition, msg_offset FROM payloads
    QUALIFY row_number() OVER (PARTITION BY msg_key, msg_ms, msg_value ORDER BY msg_partition, msg_offset) > 1
)
SELECT vehicle_id, metric_code, window_start_ms, sum(reading_value) AS excess, count(*) AS n_resent_readings
FROM summed JOIN resends USING (msg_partition, msg_offset) GROUP BY ALL
