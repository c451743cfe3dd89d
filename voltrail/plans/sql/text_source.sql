SELECT msg_partition, msg_offset, msg_key, floor(epoch_us(msg_time) / 1000)::BIGINT AS msg_ms, msg_text FROM text_lines
