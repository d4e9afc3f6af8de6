SELECT *, count(*) OVER same_data AS copies
FROM ({{shared/silver}})
WINDOW same_data AS (
    PARTITION BY source, city, sensor_id, pm25, pm10, co2_ppm, aqi_value,
        aqi_category, health_risk, latitude, longitude, recorded_at
)
QUALIFY clean_id = min(clean_id) OVER same_data
