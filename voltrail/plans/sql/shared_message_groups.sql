WITH RECURSIVE links AS (
    SELECT DISTINCT a.vehicle_id, b.vehicle_id AS other FROM senders a JOIN senders b USING (msg_partition, msg_offset)
), reachable AS (
    SELECT vehicle_id, other FROM links
    UNION
    SELECT r.vehicle_id, l.other FROM reachable r JOIN links l ON l.vehicle_id = r.other
)
SELECT vehicle_id, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(*) - 1 FROM links l WHERE l.vehicle_id = r.vehicle_id) AS n_neighbours
FROM reachable r GROUP BY vehicle_id
