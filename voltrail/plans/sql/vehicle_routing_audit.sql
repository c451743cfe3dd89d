SELECT vehicle_id, count(*) AS n_messages, count(DISTINCT msg_partition) AS n_partitions,
       count(*) FILTER (msg_key != vehicle_id) AS n_foreign_key, count(*) FILTER (msg_key IS NULL) AS n_keyless,
       count(*) FILTER (n_senders > 1) AS n_shared
FROM (SELECT *, count(*) OVER (PARTITION BY msg_partition, msg_offset) AS n_senders FROM senders)
GROUP BY vehicle_id HAVING n_partitions > 1 OR n_foreign_key > 0 OR n_shared > 0
