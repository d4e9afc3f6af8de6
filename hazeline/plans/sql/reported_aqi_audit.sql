SELECT
    sensor_id,
    count(*) AS checked_rows,
    count(*) FILTER (miss > 2) AS off_rows,
    avg(miss) AS mean_abs_error,
    max(miss) AS max_abs_error
FROM (
    SELECT sensor_id, abs(round(aqi_value - aqi, 6)) AS miss
    FROM sensor_readings, LATERAL ({{shared/ladder_index}})
    WHERE sensor_id IS NOT NULL AND NOT isnan(aqi_value) AND pm25 BETWEEN 0 AND 500
)
GROUP BY sensor_id
