WITH judged AS (
    SELECT *, CASE
        WHEN pm25 IS NULL OR isnan(pm25) THEN 'missing_pm25'
        WHEN aqi_value IS NULL OR isnan(aqi_value) THEN 'missing_aqi'
        WHEN pm25 NOT BETWEEN 0 AND 500 THEN 'pm25_range'
        WHEN (if(isnan(co2_ppm), NULL, co2_ppm) BETWEEN 400 AND 2000) IS NOT TRUE
            THEN 'co2_range'
        WHEN (if(isnan(humidity_pct), NULL, humidity_pct) BETWEEN 0 AND 100) IS NOT TRUE
            THEN 'humidity_range'
        ELSE 'superseded'
    END AS reason
    FROM sensor_readings
)
SELECT
    reading_id, sensor_id, recorded_at, reason,
    max(reading_id) FILTER (reason = 'superseded')
        OVER (PARTITION BY sensor_id, recorded_at, reason) AS kept_reading_id
FROM judged
QUALIFY reading_id IS DISTINCT FROM kept_reading_id
