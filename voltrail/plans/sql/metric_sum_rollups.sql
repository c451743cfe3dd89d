WITH grained AS (
    SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM summed
)
SELECT grain, vehicle_id, metric_code, epoch_ms(date_trunc(grain, epoch_ms(msg_ms))) AS window_start_ms,
       sum(reading_value) AS total, count(*) AS n_readings, avg(reading_value) AS mean_value,
       count(DISTINCT grained.window_start_ms) AS n_minutes
FROM grained GROUP BY 1, 2, 3, 4
