WITH distances AS (
    SELECT fleet_id, vehicle_id, round(sum(rise), 1) AS distance_km
    FROM odometer_points JOIN vehicles USING (vehicle_id)
    WHERE rise BETWEEN 0 AND 100 AND fleet_id IS NOT NULL GROUP BY ALL
)
SELECT fleet_id, row_number() OVER (PARTITION BY fleet_id ORDER BY distance_km DESC, vehicle_id)::INT AS rank_no,
       vehicle_id, distance_km, distance_km / sum(distance_km) OVER (PARTITION BY fleet_id) AS fleet_share
FROM distances WHERE distance_km > 0 QUALIFY rank_no <= 5
