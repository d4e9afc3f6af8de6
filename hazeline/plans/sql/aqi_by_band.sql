SELECT
    raw_id, pm25, aqi AS aqi_value,
    category AS aqi_category, upper(category) AS severity, risk AS health_risk
FROM ({{shared/station_pm25}}) LEFT JOIN LATERAL ({{shared/closed_index}}) ON true
