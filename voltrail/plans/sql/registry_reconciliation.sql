WITH seen AS (
    SELECT vehicle_id, max(msg_ms) AS last_seen_ms, list(DISTINCT metric_code) AS codes
    FROM readings WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id
)
SELECT vehicle_id, protocol AS listed_protocol,
       CASE WHEN codes @> ['GB_VEH_STATUS', 'BUS_ACC_STATUS'] THEN 'BOTH'
            WHEN codes @> ['GB_VEH_STATUS'] THEN 'GB'
            WHEN codes @> ['BUS_ACC_STATUS'] THEN 'BUS' END AS seen_protocol,
       last_seen_ms,
       CASE WHEN vehicles.vehicle_id IS NULL THEN 'unregistered'
            WHEN seen.vehicle_id IS NULL THEN 'silent'
            WHEN protocol = seen_protocol THEN 'ok'
            WHEN protocol != seen_protocol THEN 'protocol_mismatch'
            ELSE 'protocol_unknown' END AS finding
FROM vehicles FULL JOIN seen USING (vehicle_id)
