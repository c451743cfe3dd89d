SELECT msg_partition, msg_offset, vehicle_id, acc_status, reading_ms,
       (SELECT arg_max(soc, p.reading_ms) FROM soc_points p
        WHERE p.vehicle_id = c.vehicle_id AND c.reading_ms::HUGEINT - p.reading_ms BETWEEN 0 AND 1800000) AS soc,
       (SELECT arg_max(km, p.reading_ms) FROM odometer_points p
        WHERE p.vehicle_id = c.vehicle_id AND c.reading_ms::HUGEINT - p.reading_ms BETWEEN 0 AND 1800000) AS odometer_km
FROM changes c
