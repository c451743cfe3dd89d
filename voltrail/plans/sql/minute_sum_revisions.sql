SELECT vehicle_id, metric_code, window_start_ms, row_number() OVER revisions AS revision_no, msg_partition, msg_offset,
       sum(sum(reading_value)) OVER revisions AS running_total,
       lead(msg_offset) OVER revisions IS NULL AS is_final
FROM summed
GROUP BY vehicle_id, metric_code, window_start_ms, msg_partition, msg_offset
WINDOW revisions AS (PARTITION BY vehicle_id, metric_code, window_start_ms ORDER BY msg_partition, msg_offset)
