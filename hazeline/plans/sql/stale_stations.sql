WITH stations AS (
    SELECT
        location_id,
        first(station_name ORDER BY ingested_at DESC, raw_id DESC) AS station_name,
        count(*) AS row_count,
        count(DISTINCT recorded_at) AS distinct_times,
        max(recorded_at) AS last_recorded_at
    FROM station_readings
    WHERE location_id IS NOT NULL
    GROUP BY location_id
)
SELECT
    stations.*,
    (epoch_us(newest) - epoch_us(last_recorded_at)) // 86400000000 AS age_days,
    coalesce(last_recorded_at < newest - INTERVAL 48 HOUR, true) AS is_stale
FROM stations, (SELECT max(recorded_at) AS newest FROM station_readings)
