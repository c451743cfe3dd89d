SELECT msg_partition, msg_offset, msg_key, units::VARCHAR AS length_text FROM measured_lines
