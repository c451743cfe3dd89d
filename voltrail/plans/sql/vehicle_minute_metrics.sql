SELECT vehicle_id, window_start_ms AS minute_ms, count(*) AS n_readings,
       avg(reading_value) FILTER (quantity = 'soc') AS soc_mean,
       avg(reading_value) FILTER (quantity = 'speed') AS speed_mean,
       max(reading_value) FILTER (quantity = 'mileage') AS mileage_max,
       max(reading_value) FILTER (quantity = 'temperature') AS temperature_max
FROM readings JOIN metric_codes USING (metric_code)
WHERE vehicle_id IS NOT NULL AND reading_value IS NOT NULL AND quantity IN ('soc', 'speed', 'mileage', 'temperature')
  AND (min_value IS NULL OR isnan(min_value) OR reading_value >= min_value)
  AND (max_value IS NULL OR isnan(max_value) OR reading_value <= max_value)
GROUP BY ALL
