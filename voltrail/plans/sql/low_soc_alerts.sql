SELECT msg_partition, msg_offset, vehicle_id, reading_value AS soc, reading_ms
FROM first_socs WHERE vehicle_id IS NOT NULL AND soc > 0 AND soc <= 100
QUALIFY soc < 20 AND last_value(CASE WHEN soc < 20 THEN 'disarmed' WHEN soc >= 30 THEN 'armed' END IGNORE NULLS) OVER (
    PARTITION BY vehicle_id ORDER BY msg_partition, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
) IS DISTINCT FROM 'disarmed'
