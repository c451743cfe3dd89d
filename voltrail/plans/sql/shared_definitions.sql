-- Definitions that precede every statement in this folder.
WITH RECURSIVE
payloads AS (
    SELECT *, floor(epoch_us(msg_time) / 1000)::BIGINT AS msg_ms, try(decode(msg_value)) AS body FROM vehicle_messages
),
listed AS (
    SELECT *,
           CASE json_type(CASE WHEN json_valid(body) THEN body END)
               WHEN 'ARRAY' THEN json_extract(body, '$[*]')
               WHEN 'OBJECT' THEN [body::JSON]
           END AS elements
    FROM payloads
),
messages AS (
    SELECT * EXCLUDE (body),
           coalesce(len([e FOR e IN elements IF json_type(e) NOT IN ('OBJECT', 'NULL')]) = 0, false) AS readable,
           epoch_ms(msg_ms)::DATE AS msg_date,
           floor(msg_ms / 60000)::BIGINT * 60000 AS window_start_ms
    FROM listed
),
readings AS (
    SELECT msg_partition, msg_offset, msg_key, msg_ms, msg_date, window_start_ms,
           (place - 1)::INT AS reading_pos,
           e ->> 'vehicleId' AS vehicle_id,
           e ->> 'metricCode' AS metric_code,
           CASE WHEN json_type(e, 'value') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (e ->> 'value')::DOUBLE END
               AS reading_value,
           CASE WHEN json_type(e, 'timestamp') IN ('BIGINT', 'UBIGINT') THEN (e ->> 'timestamp')::BIGINT END
               AS reading_ms
    FROM (SELECT * EXCLUDE (elements, msg_value), unnest(elements) AS e, generate_subscripts(elements, 1) AS place
          FROM messages WHERE readable)
    WHERE json_type(e) = 'OBJECT'
),
status_readings AS (
    SELECT *,
           row_number() OVER (PARTITION BY msg_partition, msg_offset ORDER BY reading_pos) AS status_no,
           CASE WHEN vehicle_id IS NULL OR reading_value IS NULL THEN NULL
                WHEN metric_code = 'GB_VEH_STATUS' AND reading_value NOT IN (1, 2) THEN NULL
                WHEN trunc(reading_value) = 1 THEN 1
                ELSE 2 END AS acc_status
    FROM readings WHERE metric_code IN ('GB_VEH_STATUS', 'BUS_ACC_STATUS')
),
status_events AS (
    SELECT *, lag(acc_status) OVER (PARTITION BY vehicle_id ORDER BY msg_partition, msg_offset) AS previous_status
    FROM status_readings WHERE status_no = 1 AND acc_status IS NOT NULL
),
changes AS (
    SELECT * FROM status_events WHERE acc_status IS DISTINCT FROM previous_status
),
last_events AS (
    SELECT * FROM status_events
    QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY msg_partition DESC, msg_offset DESC) = 1
),
timed_events AS (
    SELECT vehicle_id, acc_status, reading_ms, msg_partition, msg_offset,
           lag(acc_status) OVER by_time AS status_before,
           reading_ms::HUGEINT - lag(reading_ms) OVER by_time AS gap_ms,
           lead(reading_ms) OVER by_time AS ms_after
    FROM status_events WHERE reading_ms IS NOT NULL
    WINDOW by_time AS (PARTITION BY vehicle_id ORDER BY reading_ms, msg_partition, msg_offset)
),
summed AS (
    SELECT * FROM readings
    WHERE metric_code IN ('BMS_SOC', 'GB_VEH_SOC', 'BUS_TOTAL_MILEAGE', 'GB_VEH_TOTAL_MILEAGE')
      AND vehicle_id IS NOT NULL AND reading_value IS NOT NULL
),
minute_sums AS (
    SELECT vehicle_id, metric_code, window_start_ms, sum(reading_value) AS total FROM summed GROUP BY ALL
),
first_socs AS (
    SELECT * FROM readings WHERE metric_code IN ('BMS_SOC', 'GB_VEH_SOC')
    QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset ORDER BY reading_pos) = 1
),
soc_points AS (
    SELECT vehicle_id, reading_ms, max(reading_value) AS soc,
           lag(reading_ms) OVER by_time AS ms_before, lag(soc) OVER by_time AS soc_before,
           reading_ms::HUGEINT - ms_before AS gap_ms,
           DATE '1970-01-01' + try_cast(reading_ms // 86400000 - (reading_ms % 86400000 < 0)::INT AS INT) AS reading_date
    FROM readings
    WHERE metric_code IN ('BMS_SOC', 'GB_VEH_SOC') AND reading_value > 0 AND reading_value <= 100
      AND vehicle_id IS NOT NULL AND reading_ms IS NOT NULL
    GROUP BY vehicle_id, reading_ms
    WINDOW by_time AS (PARTITION BY vehicle_id ORDER BY reading_ms)
),
odometer_points AS (
    SELECT vehicle_id, reading_ms, max(reading_value) AS km,
           lag(reading_ms) OVER by_time AS ms_before, km - lag(km) OVER by_time AS rise,
           reading_ms::HUGEINT - ms_before AS gap_ms,
           DATE '1970-01-01' + try_cast(reading_ms // 86400000 - (reading_ms % 86400000 < 0)::INT AS INT) AS reading_date
    FROM readings
    WHERE metric_code IN ('BUS_TOTAL_MILEAGE', 'GB_VEH_TOTAL_MILEAGE') AND reading_value > 0
      AND reading_value <= 1000000 AND vehicle_id IS NOT NULL AND reading_ms IS NOT NULL
    GROUP BY vehicle_id, reading_ms
    WINDOW by_time AS (PARTITION BY vehicle_id ORDER BY reading_ms)
),
charging AS (
    WITH moves AS (
        SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY reading_ms) AS move_no
        FROM soc_points WHERE soc != soc_before
    ), rises AS (
        SELECT *, move_no - lag(move_no) OVER by_time > 1
                  OR ms_before::HUGEINT - lag(reading_ms) OVER by_time > 1800000 AS apart
        FROM moves WHERE soc > soc_before AND gap_ms <= 1800000
        WINDOW by_time AS (PARTITION BY vehicle_id ORDER BY reading_ms)
    ), sessions AS (
        SELECT vehicle_id, min(ms_before) AS start_ms, max(reading_ms) AS end_ms,
               min(soc_before) AS start_soc, max(soc) AS end_soc
        FROM (SELECT *, count(*) FILTER (apart) OVER (PARTITION BY vehicle_id ORDER BY reading_ms) AS session_no
              FROM rises)
        GROUP BY vehicle_id, session_no HAVING count(*) >= 3 AND end_soc - start_soc >= 5
    )
    SELECT sessions.*,
           CASE WHEN battery_kwh > 0 AND isfinite(battery_kwh)
                THEN (end_soc - start_soc) * battery_kwh / 100 END AS added_kwh
    FROM sessions LEFT JOIN vehicles USING (vehicle_id)
),
senders AS (
    SELECT msg_partition, msg_offset, msg_key, msg_ms, vehicle_id, count(*) AS n_readings, max(reading_ms) AS newest_ms
    FROM readings WHERE vehicle_id IS NOT NULL GROUP BY ALL
),
stored_statuses AS (
    SELECT msg_key AS vehicle_id, (entry ->> 'accStatus')::INT AS acc_status,
           (entry ->> 'timestamp')::BIGINT AS reading_ms
    FROM (SELECT msg_key, try(decode(msg_value)::JSON) AS entry FROM status_changelog
          QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY msg_partition DESC, msg_offset DESC) = 1)
    WHERE (entry -> 'accStatus')::VARCHAR IN ('1', '2')
),
sum_updates AS (
    SELECT try(decode(unhex(hex(msg_key)[:-17]))) AS name,
           try(('0x' || hex(msg_key)[-16:])::UBIGINT::BIT::BIGINT) AS window_start_ms,
           try(decode(msg_value)::JSON) AS entry,
           count(*) OVER (PARTITION BY msg_key) AS n_updates
    FROM sum_changelog WHERE octet_length(msg_key) > 8
    QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY msg_partition DESC, msg_offset DESC) = 1
),
stored_sums AS (
    SELECT regexp_replace(name, ':[^:]*$', '') AS vehicle_id, split_part(name, ':', -1) AS metric_code,
           window_start_ms, entry::DOUBLE AS total, n_updates
    FROM sum_updates
    WHERE contains(name, ':') AND window_start_ms % 60000 = 0 AND json_type(entry) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
),
-- Unicode lower-cases the dotted capital I to an i followed by a combining dot.
lowered_lines AS (
    SELECT *, lower(replace(msg_text, 'İ', 'i' || chr(775))) AS lowered,
           regexp_extract_all(lowered, '[a-z0-9_]+') AS words
    FROM text_lines
),
line_tokens AS (
    SELECT msg_partition, msg_offset,
           CASE WHEN lowered = '' OR (len(words) > 0 AND NOT regexp_matches(lowered, '^[a-z0-9_]'))
                THEN [''] || words ELSE words END AS tokens
    FROM lowered_lines
),
measured_lines AS (
    SELECT *, length(regexp_replace(msg_text, '[\x{10000}-\x{10FFFF}]', '..', 'g')) AS units FROM text_lines
)
