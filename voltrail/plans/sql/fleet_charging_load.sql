WITH slots AS (
    SELECT *, 900000::HUGEINT * unnest(range(start_ms // 900000 - 1, end_ms // 900000 + 1)) AS slot
    FROM charging JOIN vehicles USING (vehicle_id) WHERE added_kwh IS NOT NULL
)
SELECT fleet_id, try_cast(slot AS BIGINT) AS slot_start_ms, count(DISTINCT vehicle_id) AS n_charging,
       4 * sum(added_kwh / (end_ms - start_ms) * (least(end_ms, slot + 900000) - greatest(start_ms, slot))) AS mean_kw
FROM slots WHERE slot < end_ms AND slot + 900000 > start_ms GROUP BY fleet_id, slot_start_ms
