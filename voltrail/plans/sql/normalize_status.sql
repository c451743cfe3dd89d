SELECT msg_partition, msg_offset, vehicle_id, acc_status, reading_ms FROM status_events
