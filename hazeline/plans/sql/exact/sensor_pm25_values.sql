-- Each sensor's PM2.5 values in ascending order.
SELECT sensor_id, list(pm25 ORDER BY pm25) AS ascending
FROM silver_history
WHERE source = 'iot_simulator' AND sensor_id IS NOT NULL AND NOT isnan(pm25)
GROUP BY sensor_id
