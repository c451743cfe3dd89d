SELECT msg_partition, msg_offset, vehicle_id, metric_code, reading_value FROM status_events
