WITH hourly AS (
    SELECT floor(epoch(msg_time) / 3600)::BIGINT * 3600000 AS hour_start_ms, word, count(*) AS n
    FROM (SELECT msg_time, unnest(words) AS word FROM lowered_lines) GROUP BY ALL
), gains AS (
    SELECT h.*, h.n - coalesce(b.n, 0) AS gain
    FROM hourly h LEFT JOIN hourly b ON b.word = h.word AND b.hour_start_ms = h.hour_start_ms - 3600000
)
SELECT hour_start_ms, row_number() OVER (PARTITION BY hour_start_ms ORDER BY gain DESC, word)::INT AS rank_no,
       word, n, gain
FROM gains WHERE gain > 0 QUALIFY rank_no <= 10
