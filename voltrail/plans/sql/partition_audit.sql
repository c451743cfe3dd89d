WITH compared AS (
    SELECT *, msg_offset - lag(msg_offset) OVER by_offset - 1 AS hole, max(msg_ms) OVER by_offset - msg_ms AS late_ms
    FROM payloads WINDOW by_offset AS (PARTITION BY msg_partition ORDER BY msg_offset)
)
SELECT msg_partition, count(*) AS n_messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       last_offset - first_offset + 1 - n_messages AS n_missing, coalesce(max(hole), 0) AS longest_hole,
       count(*) FILTER (late_ms > 0) AS n_late, max(late_ms) AS max_late_ms,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes
FROM compared GROUP BY msg_partition
