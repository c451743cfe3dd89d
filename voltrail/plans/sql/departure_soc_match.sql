SELECT c.msg_partition, c.msg_offset, c.vehicle_id, c.msg_ms AS departure_ms,
       count(r.reading_value) AS n_readings, min(r.reading_value) AS lowest_soc, max(r.reading_value) AS highest_soc
FROM changes c
LEFT JOIN (FROM readings WHERE metric_code IN ('BMS_SOC', 'GB_VEH_SOC')
                           AND reading_value > 0 AND reading_value <= 100) r
       ON r.vehicle_id = c.vehicle_id AND r.msg_ms BETWEEN c.msg_ms AND c.msg_ms + 300000
WHERE acc_status = 1 GROUP BY ALL
