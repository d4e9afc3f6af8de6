WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY sensor_id ORDER BY recorded_at)
            - row_number() OVER (PARTITION BY sensor_id, pm25 ORDER BY recorded_at) AS run
    FROM ({{shared/kept_sensor_readings}})
    WHERE sensor_id IS NOT NULL AND recorded_at IS NOT NULL
)
SELECT
    sensor_id, min(recorded_at) AS started_at, max(recorded_at) AS ended_at,
    pm25, count(*) AS reading_count
FROM numbered
GROUP BY sensor_id, pm25, run
HAVING count(*) >= 6
