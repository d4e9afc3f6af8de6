WITH wide AS (
    SELECT
        city,
        recorded_at,
        first(if(isnan(latitude), NULL, latitude) ORDER BY raw_id) AS latitude,
        first(if(isnan(longitude), NULL, longitude) ORDER BY raw_id) AS longitude,
        round(avg(pollutant_value) FILTER (pollutant_type = 'pm25'), 6) AS pm25,
        round(avg(pollutant_value) FILTER (pollutant_type = 'pm10'), 6) AS pm10
    FROM station_readings
    WHERE pollutant_type IN ('pm25', 'pm10') AND pollutant_value > 0 AND NOT isnan(pollutant_value)
    GROUP BY city, recorded_at
)
SELECT
    'openaq_v3' AS source, city, NULL::VARCHAR AS sensor_id, pm25, pm10, NULL::DOUBLE AS co2_ppm,
    aqi AS aqi_value, category AS aqi_category, risk AS health_risk,
    latitude, longitude, recorded_at
FROM wide, LATERAL ({{shared/ladder_index}})
