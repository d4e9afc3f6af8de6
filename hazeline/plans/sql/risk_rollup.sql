WITH per_risk AS (
    SELECT
        ['city_day', 'city', 'day', 'all'][grouping(city, report_date) + 1] AS grain,
        city, report_date, health_risk, count(*) AS readings
    FROM (SELECT *, recorded_at::DATE AS report_date FROM silver_history)
    WHERE city IS NOT NULL AND report_date IS NOT NULL
    GROUP BY health_risk, CUBE (city, report_date)
)
SELECT
    grain,
    city,
    report_date,
    sum(readings)::BIGINT AS reading_count,
    sum(if(health_risk = 'LOW', readings, 0))::BIGINT AS low_rows,
    sum(if(health_risk = 'MEDIUM', readings, 0))::BIGINT AS medium_rows,
    sum(if(health_risk = 'HIGH', readings, 0))::BIGINT AS high_rows,
    sum(if(health_risk = 'CRITICAL', readings, 0))::BIGINT AS critical_rows,
    sum(if(health_risk IN ('LOW', 'MEDIUM', 'HIGH', 'CRITICAL'), 0, readings))::BIGINT
        AS unrated_rows,
    100 * critical_rows / reading_count AS critical_pct,
    first(health_risk ORDER BY health_risk IS NULL, readings DESC, health_risk) AS dominant_risk
FROM per_risk
GROUP BY grain, city, report_date
