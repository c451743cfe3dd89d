SELECT msg_partition, msg_offset, vehicle_id, acc_status, reading_ms,
       json_object('vehicleId', vehicle_id, 'accStatus', acc_status, 'timestamp', reading_ms)::VARCHAR AS record_value
FROM changes
