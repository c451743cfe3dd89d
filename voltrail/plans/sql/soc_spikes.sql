SELECT vehicle_id, reading_ms, soc, median(soc) OVER around AS local_median
FROM soc_points
WINDOW around AS (PARTITION BY vehicle_id ORDER BY reading_ms ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
QUALIFY count(*) OVER around = 5 AND abs(soc - local_median) > 10
