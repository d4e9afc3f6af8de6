WITH alerts AS (
    SELECT
        *,
        recorded_at - INTERVAL 90 MINUTE
            >= lag(recorded_at) OVER (PARTITION BY sensor_id ORDER BY recorded_at) AS opens
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND recorded_at IS NOT NULL
        AND severity IN ('UNHEALTHY', 'VERY UNHEALTHY', 'HAZARDOUS')
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sensor_id ORDER BY recorded_at) AS episode
    FROM alerts
)
SELECT
    sensor_id, min(recorded_at) AS started_at, max(recorded_at) AS ended_at,
    count(*) AS alert_count, max(if(isnan(aqi_value), NULL, aqi_value)) AS peak_aqi
FROM numbered
GROUP BY sensor_id, episode
