SELECT
    'iot_simulator' AS source, city, sensor_id, pm25, pm10, co2_ppm, aqi_value,
    category AS aqi_category, risk AS health_risk, latitude, longitude, recorded_at
FROM ({{shared/kept_sensor_readings}})
LEFT JOIN city_centroids USING (city)
LEFT JOIN LATERAL ({{shared/closed_index}}) ON true
