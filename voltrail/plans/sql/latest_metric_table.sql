SELECT vehicle_id, metric_code, reading_value, reading_ms, msg_partition, msg_offset
FROM readings WHERE vehicle_id IS NOT NULL AND metric_code IS NOT NULL AND reading_value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY vehicle_id, metric_code ORDER BY msg_partition DESC, msg_offset DESC, reading_pos DESC) = 1
