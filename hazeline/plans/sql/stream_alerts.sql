SELECT message_id, city, sensor_id, pm25, aqi_value, severity
FROM ({{shared/device_readings}})
WHERE severity IN ('UNHEALTHY', 'VERY UNHEALTHY', 'HAZARDOUS')
