WITH readings AS ({{shared/plausible_silver}}), sensors AS (
    SELECT city, sensor_id, hour_start, round(avg(pm25), 6) AS x
    FROM readings
    WHERE source = 'iot_simulator' AND sensor_id IS NOT NULL
    GROUP BY ALL
), stations AS (
    SELECT city, hour_start, round(avg(pm25), 6) AS y
    FROM readings
    WHERE source = 'openaq_v3'
    GROUP BY ALL
)
SELECT
    city,
    sensor_id,
    count(*) AS pair_count,
    regr_slope(y, x) AS slope,
    regr_intercept(y, x) AS intercept,
    sqrt(greatest(var_pop(y) - regr_slope(y, x) * covar_pop(y, x), 0)) AS rmse,
    sqrt(avg((y - x) ^ 2)) AS raw_rmse
FROM sensors JOIN stations USING (city, hour_start)
GROUP BY city, sensor_id
HAVING count(*) >= 24 AND count(DISTINCT x) > 1
