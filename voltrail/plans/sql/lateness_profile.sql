WITH delays AS (
    SELECT msg_date, max(msg_ms) OVER (PARTITION BY msg_partition ORDER BY msg_offset) - msg_ms AS late_ms FROM messages
)
SELECT msg_date, allowance_ms, count(*) FILTER (late_ms > allowance_ms) AS n_too_late, count(*) AS n_messages
FROM (SELECT *, unnest([0, 1, 10, 60, 360, 1440, 4320]) * 60000::BIGINT AS allowance_ms FROM delays)
GROUP BY msg_date, allowance_ms
