WITH numbered AS (
    SELECT *, count(*) FILTER (soc != soc_before) OVER (PARTITION BY vehicle_id ORDER BY reading_ms) AS run_no
    FROM soc_points
), plateaus AS (
    SELECT vehicle_id, min(reading_ms) AS start_ms, max(reading_ms) AS end_ms, soc, count(*) AS n_points
    FROM numbered GROUP BY vehicle_id, run_no, soc HAVING n_points >= 10
)
SELECT plateaus.*, round(sum(rise), 1) AS distance_km
FROM plateaus JOIN odometer_points USING (vehicle_id)
WHERE ms_before >= start_ms AND reading_ms <= end_ms AND rise BETWEEN 0 AND 100
GROUP BY ALL HAVING distance_km > 5
