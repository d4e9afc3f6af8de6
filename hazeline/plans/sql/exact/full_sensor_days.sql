-- The sensor days with enough readings to tell their zone from.
SELECT
    sensor_id,
    recorded_at::DATE AS report_date,
    count(*) AS reading_count,
    sensor_registry.zone_type AS registered_zone
FROM ({{shared/kept_sensor_readings}}) LEFT JOIN sensor_registry USING (sensor_id)
WHERE sensor_id IS NOT NULL AND recorded_at IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 12
