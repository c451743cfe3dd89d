WITH firsts AS (
    SELECT msg_partition, msg_offset,
           CASE WHEN vehicle_id IS NULL OR reading_value IS NULL THEN 'null_field'
                WHEN acc_status IS NULL THEN 'invalid_gb'
                WHEN acc_status = 1 THEN 'online'
                ELSE 'offline' END AS verdict,
           acc_status IS NULL AND count(acc_status) OVER (PARTITION BY msg_partition, msg_offset) > 0 AS hiding
    FROM status_readings QUALIFY status_no = 1
)
SELECT msg_date, if(readable, coalesce(verdict, 'no_status'), 'unreadable') AS outcome,
       count(*) AS n_messages, count(*) FILTER (hiding) AS n_hiding
FROM messages LEFT JOIN firsts USING (msg_partition, msg_offset) GROUP BY ALL
