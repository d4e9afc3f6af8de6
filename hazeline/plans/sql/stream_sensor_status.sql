SELECT sensor_id, city, message_id, recorded_at, pm25, aqi_value, severity
FROM ({{shared/device_readings}})
WHERE sensor_id IS NOT NULL AND pm25 BETWEEN 0 AND 500 AND recorded_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY recorded_at DESC, message_id DESC) = 1
