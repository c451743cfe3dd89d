SELECT msg_partition, msg_offset, reading_pos, vehicle_id, metric_code, reading_value, reading_ms, msg_ms, msg_date
FROM readings
