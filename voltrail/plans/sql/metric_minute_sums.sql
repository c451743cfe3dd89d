SELECT vehicle_id, metric_code, window_start_ms, total FROM minute_sums
