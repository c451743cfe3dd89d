SELECT msg_partition, msg_offset, reading_pos, vehicle_id, metric_code, reading_value, reading_ms
FROM status_readings WHERE status_no = 1
