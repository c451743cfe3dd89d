WITH flips AS (
    SELECT vehicle_id, msg_ms, count(*) OVER (PARTITION BY vehicle_id ORDER BY msg_ms RANGE 1799999 PRECEDING) AS burst
    FROM status_events WHERE acc_status != previous_status
)
SELECT vehicle_id, max(burst) AS peak_flips, first(msg_ms ORDER BY burst DESC, msg_ms) AS peak_ms, count(*) AS n_flips
FROM flips GROUP BY vehicle_id HAVING peak_flips >= 5
