WITH rolling AS (
    SELECT
        sensor_id,
        hour_start,
        pm25 AS hour_pm25,
        count(*) OVER last_day::INTEGER AS hours_covered,
        if(count(*) OVER last_day >= 18, round(avg(pm25) OVER last_day, 6), NULL) AS pm25
    FROM ({{shared/sensor_hours}})
    WINDOW last_day AS (PARTITION BY sensor_id ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING)
)
SELECT
    sensor_id, hour_start, hour_pm25, hours_covered,
    pm25 AS rolling_pm25, aqi AS rolling_aqi, category AS aqi_category
FROM rolling LEFT JOIN LATERAL ({{shared/ladder_index}}) ON true
