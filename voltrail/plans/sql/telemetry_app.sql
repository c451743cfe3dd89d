SELECT 'ONLINE_OFFLINE' AS topic, vehicle_id AS record_key, reading_ms AS time_ms, msg_partition, msg_offset,
       acc_status::DOUBLE AS amount
FROM changes
UNION ALL
SELECT 'stat_minute', vehicle_id || ':' || metric_code, window_start_ms, NULL, NULL, total FROM minute_sums
