-- The readings that gains and daily profiles are made from.
SELECT city, sensor_id, hour_start, hour(recorded_at) AS hour, pm25
FROM ({{shared/plausible_silver}})
WHERE source = 'iot_simulator' AND sensor_id IS NOT NULL AND pm25 > 0
