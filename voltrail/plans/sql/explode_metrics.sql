SELECT msg_partition, msg_offset, reading_pos, vehicle_id || ':' || metric_code AS series, reading_value FROM summed
