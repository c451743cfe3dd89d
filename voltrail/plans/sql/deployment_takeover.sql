SELECT 'status' AS store_name, hex(vehicle_id) AS key_hex, coalesce(e.acc_status, s.acc_status)::DOUBLE AS amount,
       CASE WHEN e.acc_status IS NULL THEN s.reading_ms ELSE e.reading_ms END AS time_ms
FROM last_events e FULL JOIN stored_statuses s USING (vehicle_id)
UNION ALL
SELECT 'sum', hex(vehicle_id || ':' || metric_code) || lpad(hex(window_start_ms), 16, '0'),
       coalesce(s.total, 0) + coalesce(n.total, 0), window_start_ms
FROM stored_sums s FULL JOIN minute_sums n USING (vehicle_id, metric_code, window_start_ms)
