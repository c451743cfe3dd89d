SELECT fleet_id,
       count(*) FILTER (acc_status = 1) AS n_online,
       count(*) FILTER (acc_status = 2) AS n_offline,
       count(*) FILTER (acc_status IS NULL) AS n_unknown
FROM last_events FULL JOIN vehicles USING (vehicle_id)
GROUP BY fleet_id
