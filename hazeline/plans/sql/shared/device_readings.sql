-- Device messages as Bronze readings, with their `message_id`.
WITH messages AS (
    SELECT
        message_id,
        sensor_id,
        if(isnan(pm25), NULL, pm25) AS pm25,
        if(isnan(pm10), NULL, pm10) AS pm10,
        if(isnan(co2_ppm), NULL, co2_ppm) AS co2_ppm,
        if(isnan(temperature_c), NULL, temperature_c) AS temperature_c,
        if(isnan(humidity_pct), NULL, humidity_pct) AS humidity_pct,
        if(isnan(wind_speed_kmh), NULL, wind_speed_kmh) AS wind_speed_kmh,
        recorded_at AS recorded_text
    FROM device_feed
)
SELECT
    message_id, sensor_id, city, zone_type,
    pm25, pm10, co2_ppm, temperature_c, humidity_pct, wind_speed_kmh,
    aqi AS aqi_value,
    upper(category) AS severity,
    {{shared/utc_time}} AS recorded_at
FROM messages
LEFT JOIN sensor_registry USING (sensor_id)
LEFT JOIN LATERAL ({{shared/closed_index}}) ON true
