WITH lasting AS (
    SELECT * FROM changes
    WINDOW by_arrival AS (PARTITION BY vehicle_id ORDER BY msg_partition, msg_offset)
    QUALIFY coalesce(abs(lead(msg_ms) OVER by_arrival - msg_ms) >= 60000, true)
)
SELECT msg_partition, msg_offset, vehicle_id, acc_status, reading_ms FROM lasting
QUALIFY acc_status IS DISTINCT FROM lag(acc_status) OVER (PARTITION BY vehicle_id ORDER BY msg_partition, msg_offset)
