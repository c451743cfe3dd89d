WITH numbered AS (
    SELECT *, count(*) FILTER (status_before IS DISTINCT FROM 1 OR gap_ms > 600000)
                  OVER (PARTITION BY vehicle_id ORDER BY reading_ms, msg_partition, msg_offset) AS trip_no
    FROM timed_events WHERE acc_status = 1
), trips AS (
    SELECT vehicle_id, min(reading_ms) AS start_ms, max(reading_ms) AS end_ms
    FROM numbered GROUP BY vehicle_id, trip_no HAVING end_ms - start_ms >= 60000
)
SELECT *,
       (SELECT coalesce(sum(rise), 0) FROM odometer_points p
        WHERE p.vehicle_id = t.vehicle_id AND ms_before >= start_ms AND reading_ms <= end_ms AND rise BETWEEN 0 AND 100
       ) AS distance_km,
       (SELECT arg_min(soc, reading_ms) - arg_max(soc, reading_ms) FROM soc_points p
        WHERE p.vehicle_id = t.vehicle_id AND reading_ms BETWEEN start_ms AND end_ms
       ) AS soc_used
FROM trips t
