SELECT
    sensor_id,
    CASE
        WHEN registry.city IS NULL THEN 'unregistered'
        WHEN count(reading_id) = 0 THEN 'silent'
        ELSE 'reporting'
    END AS status,
    registry.city AS registered_city,
    count(reading_id) AS reading_count,
    count(reading_id) FILTER (
        registry.city IS NOT NULL AND reading.city IS DISTINCT FROM registry.city
    ) AS city_mismatches,
    count(reading_id) FILTER (
        registry.city IS NOT NULL AND reading.zone_type IS DISTINCT FROM registry.zone_type
    ) AS zone_mismatches,
    max(ingested_at) AS last_ingested_at
FROM sensor_readings AS reading FULL JOIN sensor_registry AS registry USING (sensor_id)
WHERE sensor_id IS NOT NULL
GROUP BY sensor_id, registry.city
