WITH distances AS (
    SELECT vehicle_id, reading_ms // 600000 - (reading_ms % 600000 < 0)::INT AS slot,
           arg_max(km, reading_ms) - arg_min(km, reading_ms) AS x
    FROM odometer_points GROUP BY ALL
), charges AS (
    SELECT vehicle_id, reading_ms // 600000 - (reading_ms % 600000 < 0)::INT AS slot,
           arg_min(soc, reading_ms) - arg_max(soc, reading_ms) AS y
    FROM soc_points GROUP BY ALL
), samples AS (
    SELECT model_name, x, y, regr_slope(y, x) OVER model AS slope, regr_intercept(y, x) OVER model AS base,
           count(*) OVER model >= 10 AND max(x) OVER model - min(x) OVER model >= 0.05 AS enough
    FROM distances JOIN charges USING (vehicle_id, slot) JOIN vehicles USING (vehicle_id)
    WHERE x BETWEEN 1 AND 30 AND y BETWEEN 0 AND 30
    WINDOW model AS (PARTITION BY model_name)
)
SELECT model_name, count(*) AS n_samples, max(slope) FILTER (enough) AS soc_per_km,
       max(base) FILTER (enough) AS intercept, sqrt(avg((y - base - slope * x) ** 2) FILTER (enough)) AS rmse
FROM samples GROUP BY model_name
