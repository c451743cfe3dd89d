WITH delays AS (
    SELECT vehicle_id, count(*) AS n,
           list_sort(list(least(msg_ms::HUGEINT - newest_ms, 9223372036854775807)::BIGINT)) AS sorted
    FROM senders WHERE newest_ms IS NOT NULL GROUP BY vehicle_id
)
SELECT vehicle_id, n AS n_messages, sorted[ceil(n / 2)::BIGINT] AS median_delay_ms,
       sorted[ceil(95 * n / 100)::BIGINT] AS p95_delay_ms, abs(median_delay_ms) > 60000 AS clock_wrong
FROM delays
