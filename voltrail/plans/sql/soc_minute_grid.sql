WITH inside AS (
    SELECT *, 60000::HUGEINT * unnest(range(ms_before // 60000, reading_ms // 60000 + 1)) AS minute
    FROM soc_points WHERE gap_ms <= 1800000
)
SELECT vehicle_id, reading_ms AS minute_ms, soc, 0::BIGINT AS gap_ms FROM soc_points WHERE reading_ms % 60000 = 0
UNION ALL
SELECT vehicle_id, minute::BIGINT, soc_before + (soc - soc_before) * (minute - ms_before) / gap_ms, gap_ms::BIGINT
FROM inside WHERE minute > ms_before AND minute < reading_ms
