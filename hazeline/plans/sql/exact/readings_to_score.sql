-- The Bronze readings that get a fault score.
SELECT reading_id, coalesce(pm25 < 0, false) AS is_negative
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND recorded_at IS NOT NULL
