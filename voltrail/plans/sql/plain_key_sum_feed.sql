SELECT vehicle_id || ':' || metric_code AS record_key, window_start_ms, total
FROM summed JOIN minute_sums USING (vehicle_id, metric_code, window_start_ms)
QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY msg_partition DESC, msg_offset DESC) = 1
