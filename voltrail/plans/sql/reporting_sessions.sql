WITH gaps AS (
    SELECT *, msg_ms - lag(msg_ms) OVER (PARTITION BY vehicle_id ORDER BY msg_ms) AS gap_ms FROM senders
), numbered AS (
    SELECT *, count(*) FILTER (gap_ms > 300000) OVER (PARTITION BY vehicle_id ORDER BY msg_ms) AS session_no FROM gaps
)
SELECT vehicle_id, min(msg_ms) AS start_ms, max(msg_ms) AS end_ms, count(*) AS n_messages,
       sum(n_readings)::BIGINT AS n_readings
FROM numbered GROUP BY vehicle_id, session_no
