SELECT vehicle_id,
       coalesce(e.acc_status, s.acc_status) AS acc_status,
       CASE WHEN e.acc_status IS NULL THEN s.reading_ms ELSE e.reading_ms END AS reading_ms,
       CASE WHEN s.acc_status IS NULL THEN 'inserted'
            WHEN e.acc_status IS NULL THEN 'kept'
            WHEN e.acc_status != s.acc_status THEN 'changed'
            ELSE 'refreshed' END AS outcome
FROM last_events e FULL JOIN stored_statuses s USING (vehicle_id)
