-- The headline figures of `silver`.
SELECT *
FROM (
    SELECT
        count(*) AS total_readings,
        avg(pm25) AS avg_pm25,
        avg(if(health_risk = 'CRITICAL', 100, 0)) AS critical_pct
    FROM silver
), (
    SELECT
        count(*) FILTER (is_anomaly) AS spike_rows,
        max(recorded_at) AS newest_at,
        count(*) FILTER (is_anomaly AND recorded_at >= newest_at - INTERVAL 1 HOUR)
            AS spikes_last_hour
    FROM ({{shared/flagged}})
)
