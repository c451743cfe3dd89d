SELECT msg_partition, msg_offset, reading_pos, vehicle_id, reading_value, reading_ms
FROM readings WHERE metric_code = 'BMS_SOC'
QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset ORDER BY reading_pos) = 1
