SELECT snapshot_date, vehicle_id,
       last(acc_status ORDER BY msg_partition, msg_offset) AS acc_status,
       last(reading_ms ORDER BY msg_partition, msg_offset) AS reading_ms,
       bool_or(msg_date = snapshot_date) AS reported
FROM (SELECT DISTINCT msg_date AS snapshot_date FROM messages) JOIN status_events ON msg_date <= snapshot_date
GROUP BY snapshot_date, vehicle_id
