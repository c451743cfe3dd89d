SELECT vehicle_id, metric_code, window_start_ms,
       hex(vehicle_id || ':' || metric_code) || lpad(hex(window_start_ms), 16, '0') AS key_hex, total
FROM minute_sums
