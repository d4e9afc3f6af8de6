SELECT
    reading_id,
    aqi_value,
    if(aqi_value IS NULL, NULL, coalesce(category, 'Hazardous')) AS aqi_category,
    upper(aqi_category) AS severity,
    if(aqi_value IS NULL, NULL, coalesce(risk, 'CRITICAL')) AS health_risk
FROM (SELECT reading_id, if(isnan(aqi_value), NULL, aqi_value) AS aqi_value FROM sensor_readings)
LEFT JOIN ({{shared/bands}}) ON aqi_value BETWEEN i_lo AND i_hi
