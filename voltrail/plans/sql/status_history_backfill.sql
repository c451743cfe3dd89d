WITH numbered AS (
    SELECT *, count(*) FILTER (acc_status IS DISTINCT FROM previous_status)
                  OVER (PARTITION BY vehicle_id ORDER BY msg_partition, msg_offset) AS period_no
    FROM status_events
)
SELECT vehicle_id, period_no, acc_status,
       first(reading_ms ORDER BY msg_partition, msg_offset) AS start_ms,
       lead(start_ms) OVER (PARTITION BY vehicle_id ORDER BY period_no) AS end_ms,
       count(*) AS n_events,
       period_no = max(period_no) OVER (PARTITION BY vehicle_id) AS is_current
FROM numbered GROUP BY vehicle_id, period_no, acc_status
