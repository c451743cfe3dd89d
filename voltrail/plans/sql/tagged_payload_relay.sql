SELECT msg_partition, msg_offset, 'R' || msg_text || units AS tagged FROM measured_lines WHERE units > 5
