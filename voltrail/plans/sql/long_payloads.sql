SELECT msg_partition, msg_offset, msg_text FROM measured_lines WHERE units > 5
