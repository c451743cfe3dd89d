WITH pairs AS (
    SELECT vehicle_id,
           first(reading_value ORDER BY reading_pos) FILTER (metric_code = 'GB_VEH_STATUS') AS gb_status,
           first(reading_value ORDER BY reading_pos) FILTER (metric_code = 'BUS_ACC_STATUS') AS bus_status,
           first(reading_value ORDER BY reading_pos) FILTER (metric_code = 'GB_VEH_SOC') AS gb_soc,
           first(reading_value ORDER BY reading_pos) FILTER (metric_code = 'BMS_SOC') AS bus_soc,
           CASE WHEN gb_status IN (1, 2) THEN (gb_status = 1) != (trunc(bus_status) = 1) END AS conflicts,
           CASE WHEN least(gb_soc, bus_soc) > 0 AND greatest(gb_soc, bus_soc) <= 100
                THEN abs(gb_soc - bus_soc) END AS gap
    FROM readings WHERE vehicle_id IS NOT NULL GROUP BY msg_partition, msg_offset, vehicle_id
)
SELECT vehicle_id, count(conflicts) AS n_status_pairs, count(*) FILTER (conflicts) AS n_conflicts,
       count(gap) AS n_soc_pairs, avg(gap) AS mean_soc_gap, max(gap) AS max_soc_gap
FROM pairs GROUP BY vehicle_id HAVING n_status_pairs + n_soc_pairs > 0
