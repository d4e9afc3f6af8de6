SELECT
    'iot_simulator' AS source, city, sensor_id, pm25, pm10, co2_ppm, aqi_value,
    category AS aqi_category, risk AS health_risk,
    NULL::DOUBLE AS latitude, NULL::DOUBLE AS longitude, recorded_at
FROM ({{shared/last_ingested_sensor_readings}})
LEFT JOIN LATERAL ({{shared/ladder_index}}) ON true
