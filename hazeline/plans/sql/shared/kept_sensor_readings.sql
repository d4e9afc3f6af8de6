SELECT *
FROM ({{shared/valid_sensor_readings}})
QUALIFY row_number() OVER (PARTITION BY sensor_id, recorded_at ORDER BY reading_id DESC) = 1
