SELECT vehicle_id, start_ms, end_ms, start_soc, end_soc, added_kwh FROM charging
