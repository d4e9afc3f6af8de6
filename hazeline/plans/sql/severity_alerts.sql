SELECT
    reading_id, city, sensor_id,
    if(isnan(pm25), NULL, pm25) AS pm25,
    if(isnan(aqi_value), NULL, aqi_value) AS aqi_value,
    severity
FROM sensor_readings
WHERE severity IN ('UNHEALTHY', 'VERY UNHEALTHY', 'HAZARDOUS')
