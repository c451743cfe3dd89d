SELECT msg_partition, msg_offset, readable, count(reading_pos)::INT AS n_readings
FROM messages LEFT JOIN readings USING (msg_partition, msg_offset)
GROUP BY ALL
