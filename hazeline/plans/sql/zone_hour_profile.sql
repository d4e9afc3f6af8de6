WITH per_sensor AS (
    SELECT
        sensor_id, hour(recorded_at)::INTEGER AS utc_hour,
        count(*) AS readings, avg(pm25) AS pm25, avg(co2_ppm) AS co2
    FROM ({{shared/plausible_silver}})
    WHERE source = 'iot_simulator'
    GROUP BY ALL
)
SELECT
    city, zone_type, utc_hour, count(*) AS sensor_count, sum(readings)::BIGINT AS reading_count,
    avg(pm25) AS avg_pm25, avg(co2) AS avg_co2
FROM per_sensor JOIN sensor_registry USING (sensor_id)
GROUP BY ALL
