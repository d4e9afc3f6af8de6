WITH pairs AS (
    SELECT
        sensor_id,
        pm25,
        unnest(['wind_speed_kmh', 'humidity_pct', 'temperature_c']) AS measure,
        unnest([wind_speed_kmh, humidity_pct, temperature_c]) AS level
    FROM ({{shared/kept_sensor_readings}})
    WHERE sensor_id IS NOT NULL
)
SELECT
    sensor_id,
    measure,
    count(x) AS pair_count,
    if(count(x) >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL)
        AS correlation
FROM (SELECT *, if(isfinite(level), level, NULL) AS x, if(x IS NULL, NULL, pm25) AS y FROM pairs)
GROUP BY sensor_id, measure
