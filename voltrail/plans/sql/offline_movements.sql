SELECT p.vehicle_id, p.ms_before AS from_ms, p.reading_ms AS to_ms, rise AS moved_km
FROM odometer_points p
JOIN status_events e ON e.vehicle_id = p.vehicle_id AND e.reading_ms BETWEEN p.ms_before AND p.reading_ms
WHERE rise > 1 AND rise <= 100
GROUP BY 1, 2, 3, 4
HAVING bool_and(acc_status = 2) AND min(e.reading_ms) = from_ms AND max(e.reading_ms) = to_ms
