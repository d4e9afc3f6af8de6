SELECT
    city,
    hour_start,
    count(*) FILTER (source = 'iot_simulator') AS sensor_rows,
    count(*) FILTER (source = 'openaq_v3') AS station_rows,
    avg(pm25) FILTER (source = 'iot_simulator') AS sensor_pm25,
    avg(pm25) FILTER (source = 'openaq_v3') AS station_pm25,
    sensor_pm25 / nullif(station_pm25, 0) AS ratio
FROM ({{shared/plausible_silver}})
WHERE city IS NOT NULL AND source IN ('iot_simulator', 'openaq_v3')
GROUP BY city, hour_start
