SELECT vehicle_id, metric_code, window_start_ms,
       coalesce(s.total, 0) + coalesce(n.total, 0) AS total,
       CASE WHEN n.total IS NULL THEN 'stored' WHEN s.total IS NULL THEN 'new' ELSE 'revised' END AS origin
FROM stored_sums s FULL JOIN minute_sums n USING (vehicle_id, metric_code, window_start_ms)
