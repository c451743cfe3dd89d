SELECT vehicle_id, metric_code, window_start_ms, total, n_updates FROM stored_sums
