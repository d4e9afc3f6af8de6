SELECT raw_id, pm25, aqi AS aqi_value, category AS aqi_category, risk AS health_risk
FROM ({{shared/station_pm25}}) LEFT JOIN LATERAL ({{shared/ladder_index}}) ON true
