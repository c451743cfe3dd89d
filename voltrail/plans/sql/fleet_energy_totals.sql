WITH steps AS (
    SELECT vehicle_id, fleet_id, model_name, reading_date AS energy_date,
           (soc - soc_before) * battery_kwh / 100 AS kwh
    FROM soc_points JOIN vehicles USING (vehicle_id)
    WHERE abs(soc - soc_before) <= 20 AND battery_kwh > 0 AND isfinite(battery_kwh)
)
SELECT grouping(fleet_id, model_name, energy_date)::INT AS rolled_up, fleet_id, model_name, energy_date,
       sum(greatest(-kwh, 0)) AS used_kwh, sum(greatest(kwh, 0)) AS charged_kwh,
       count(DISTINCT vehicle_id) AS n_vehicles
FROM steps GROUP BY CUBE (fleet_id, model_name, energy_date) HAVING count(*) > 0
