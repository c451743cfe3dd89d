SELECT msg_partition, msg_offset, vehicle_id, reading_value AS soc
FROM first_socs WHERE vehicle_id IS NOT NULL AND reading_value IS NOT NULL
