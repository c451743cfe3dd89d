SELECT msg_partition, msg_offset, vehicle_id, acc_status, reading_ms, previous_status FROM changes
