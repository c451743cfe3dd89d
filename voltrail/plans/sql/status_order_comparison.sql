WITH compared AS (
    SELECT *, lag(acc_status) OVER by_arrival AS status_arrived_before, max(reading_ms) OVER by_arrival AS newest_ms
    FROM timed_events WINDOW by_arrival AS (PARTITION BY vehicle_id ORDER BY msg_partition, msg_offset)
)
SELECT vehicle_id,
       count(*) AS n_events,
       count(*) FILTER (reading_ms < newest_ms) AS n_stale,
       count(*) FILTER (acc_status IS DISTINCT FROM status_arrived_before) AS changes_by_arrival,
       count(*) FILTER (acc_status IS DISTINCT FROM status_before) AS changes_by_time,
       last(acc_status ORDER BY msg_partition, msg_offset) AS status_by_arrival,
       last(acc_status ORDER BY reading_ms, msg_partition, msg_offset) AS status_by_time
FROM compared GROUP BY vehicle_id
