WITH moves AS (
    SELECT *, lag(km) OVER by_time AS previous_km,
           lead(km) OVER by_time - previous_km
               BETWEEN 0 AND 1 + 3 * (lead(reading_ms) OVER by_time - ms_before::HUGEINT) / 60000 AS can_be_skipped
    FROM odometer_points WINDOW by_time AS (PARTITION BY vehicle_id ORDER BY reading_ms)
)
SELECT vehicle_id, reading_ms, previous_km, km AS odometer_km, if(rise < 0, 'rollback', 'jump') AS kind,
       coalesce(can_be_skipped OR lag(can_be_skipped) OVER (PARTITION BY vehicle_id ORDER BY reading_ms), false)
           AS transient
FROM moves
QUALIFY rise NOT BETWEEN 0 AND 1 + 3 * gap_ms / 60000
