SELECT msg_partition, msg_offset, msg_key, msg_ms FROM first_socs
