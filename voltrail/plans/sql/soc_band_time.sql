SELECT vehicle_id, least(floor(soc_before / 10) * 10, 90)::INT AS soc_band,
       sum(least(gap_ms, 21600000))::BIGINT AS held_ms,
       held_ms / sum(held_ms) OVER (PARTITION BY vehicle_id) AS time_share
FROM soc_points WHERE ms_before IS NOT NULL GROUP BY vehicle_id, soc_band
