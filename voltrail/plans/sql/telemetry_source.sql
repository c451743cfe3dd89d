SELECT msg_partition, msg_offset, msg_key, msg_ms, topic, octet_length(msg_value) AS payload_bytes FROM payloads
