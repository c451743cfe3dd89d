SELECT msg_date, r.metric_code, c.metric_code IS NOT NULL AS listed, count(*) AS n_readings,
       count(DISTINCT vehicle_id) AS n_vehicles, count(*) - count(reading_value) AS n_null_values,
       count(*) FILTER ((NOT isnan(min_value) AND reading_value < min_value)
                        OR (NOT isnan(max_value) AND reading_value > max_value)) AS n_out_of_range,
       min(reading_value) AS lowest, max(reading_value) AS highest
FROM readings r LEFT JOIN metric_codes c ON c.metric_code = r.metric_code GROUP BY ALL
