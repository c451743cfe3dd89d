SELECT msg_partition, msg_offset, vehicle_id, e.acc_status, e.reading_ms,
       coalesce(e.previous_status, s.acc_status) AS previous_status
FROM status_events e LEFT JOIN stored_statuses s USING (vehicle_id)
WHERE e.acc_status IS DISTINCT FROM coalesce(e.previous_status, s.acc_status)
