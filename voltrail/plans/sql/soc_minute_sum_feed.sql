SELECT vehicle_id, window_start_ms, hex(vehicle_id) || lpad(hex(window_start_ms), 16, '0') AS key_hex,
       sum(reading_value) AS total
FROM first_socs WHERE vehicle_id IS NOT NULL AND reading_value IS NOT NULL GROUP BY ALL
