WITH counted AS (
    SELECT msg_partition, msg_offset,
           count(*) FILTER (vehicle_id IS NULL OR metric_code IS NULL
                            OR reading_value IS NULL OR reading_ms IS NULL) AS n
    FROM readings GROUP BY ALL
)
SELECT msg_partition, msg_offset,
       CASE WHEN msg_value IS NULL THEN 'null_payload'
            WHEN NOT readable THEN 'unreadable'
            WHEN n IS NULL THEN 'no_readings'
            ELSE 'incomplete_reading' END AS reason,
       coalesce(n, 0) AS n_incomplete,
       octet_length(msg_value) AS payload_bytes
FROM messages LEFT JOIN counted USING (msg_partition, msg_offset)
WHERE n IS DISTINCT FROM 0
