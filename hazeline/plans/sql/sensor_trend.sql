WITH silver AS (SELECT * FROM ({{shared/silver}}) WHERE city IS NOT NULL)
SELECT clean_id, sensor_id, city, recorded_at, pm25, aqi_value, is_anomaly
FROM ({{shared/flagged}})
WHERE recorded_at >= newest_at - INTERVAL 6 HOUR
