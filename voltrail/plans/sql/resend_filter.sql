SELECT msg_partition, msg_offset, msg_key, msg_ms, octet_length(msg_value) AS payload_bytes
FROM payloads
QUALIFY row_number() OVER (PARTITION BY msg_key, msg_ms, msg_value ORDER BY msg_partition, msg_offset) = 1
