SELECT msg_partition, msg_offset,
       row_number() OVER (PARTITION BY msg_partition, msg_offset ORDER BY reading_pos)::INT AS match_no,
       vehicle_id, metric_code, reading_value, reading_ms
FROM readings WHERE metric_code IN ('BUS_TOTAL_MILEAGE', 'GB_VEH_TOTAL_MILEAGE')
