SELECT vehicle_id, acc_status, reading_ms FROM last_events
