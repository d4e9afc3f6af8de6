WITH wide AS (
    SELECT
        location_id, latitude, longitude, recorded_at,
        round(avg(pollutant_value) FILTER (pollutant_type = 'pm25'), 6) AS pm25,
        round(avg(pollutant_value) FILTER (pollutant_type = 'pm10'), 6) AS pm10,
        count(*) AS value_count
    FROM station_readings
    WHERE pollutant_type IN ('pm25', 'pm10') AND pollutant_value > 0 AND NOT isnan(pollutant_value)
        AND isfinite(latitude) AND isfinite(longitude)
        AND COLUMNS('location_id|station_name|city|country_code|recorded_at') IS NOT NULL
    GROUP BY location_id, station_name, city, country_code, latitude, longitude, recorded_at
), indexed AS (
    SELECT wide.*, aqi FROM wide LEFT JOIN LATERAL ({{shared/closed_index}}) ON true
)
SELECT
    location_id,
    'openaq_v3' AS source,
    (
        SELECT c.city
        FROM city_centroids AS c
        ORDER BY (c.latitude - s.latitude) ^ 2 + (c.longitude - s.longitude) ^ 2, list_order, c.city
        LIMIT 1
    ) AS city,
    NULL::VARCHAR AS sensor_id,
    pm25,
    pm10,
    NULL::DOUBLE AS co2_ppm,
    aqi AS aqi_value,
    if(aqi IS NULL, NULL, coalesce(category, 'Hazardous')) AS aqi_category,
    if(aqi IS NULL, NULL, coalesce(risk, 'CRITICAL')) AS health_risk,
    latitude, longitude, recorded_at, value_count
FROM indexed AS s LEFT JOIN ({{shared/bands}}) ON aqi BETWEEN i_lo AND i_hi
