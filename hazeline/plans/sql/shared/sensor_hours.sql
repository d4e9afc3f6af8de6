SELECT sensor_id, hour_start, avg(pm25) AS pm25, count(*) AS reading_count
FROM ({{shared/plausible_silver}})
WHERE source = 'iot_simulator' AND sensor_id IS NOT NULL
GROUP BY ALL
