SELECT
    row_number() OVER (ORDER BY recorded_at DESC NULLS LAST, clean_id DESC)::INTEGER AS row_no,
    clean_id, recorded_at, city, sensor_id, source, pm25, aqi_value, aqi_category, health_risk
FROM ({{shared/silver}})
WHERE city IS NOT NULL
QUALIFY row_no <= 25
