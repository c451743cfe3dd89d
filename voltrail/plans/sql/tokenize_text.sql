SELECT msg_partition, msg_offset, (generate_subscripts(tokens, 1) - 1)::INT AS token_pos, unnest(tokens) AS word
FROM line_tokens
