WITH signs AS (
    SELECT DISTINCT sensor_id, recorded_at
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND recorded_at IS NOT NULL
)
SELECT
    sensor_id,
    recorded_at AS last_seen_at,
    lead(recorded_at) OVER (PARTITION BY sensor_id ORDER BY recorded_at) AS resumed_at,
    (epoch_us(coalesce(resumed_at, max(recorded_at) OVER ())) - epoch_us(recorded_at)) / 1e6
        AS gap_seconds
FROM signs
QUALIFY gap_seconds > 7200
