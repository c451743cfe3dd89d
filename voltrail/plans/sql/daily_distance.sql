SELECT vehicle_id, reading_date AS drive_date,
       coalesce(sum(rise) FILTER (rise BETWEEN 0 AND 100), 0) AS distance_km,
       count(*) AS n_steps,
       count(*) FILTER (rise NOT BETWEEN 0 AND 100) AS n_rejected
FROM odometer_points WHERE rise IS NOT NULL GROUP BY ALL
