WITH sensor_readings AS (
    SELECT *, message_id AS reading_id FROM ({{shared/device_readings}})
), station_readings AS (
    SELECT *, {{shared/utc_time}} AS recorded_at FROM ({{shared/station_bronze}})
)
SELECT * FROM ({{bronze_to_gold}})
