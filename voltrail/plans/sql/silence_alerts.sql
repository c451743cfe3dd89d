SELECT vehicle_id, msg_ms AS last_seen_ms,
       lead(msg_ms) OVER (PARTITION BY vehicle_id ORDER BY msg_ms, msg_partition, msg_offset) AS resumed_ms
FROM status_events
QUALIFY acc_status = 1 AND coalesce(resumed_ms, (SELECT max(msg_ms) FROM payloads)) - msg_ms > 600000
