-- The unrounded figures of every city and date of `silver`, null ones included.
WITH dated AS (
    SELECT
        *,
        recorded_at::DATE AS report_date,
        count(health_risk) OVER (PARTITION BY city, recorded_at::DATE, health_risk) AS risk_rows
    FROM silver
)
SELECT
    city,
    report_date,
    avg(aqi_value) AS avg_aqi,
    max(aqi_value) AS max_aqi,
    min(aqi_value) AS min_aqi,
    avg(pm25) AS avg_pm25,
    avg(co2_ppm) AS avg_co2,
    first(health_risk ORDER BY risk_rows DESC, health_risk) AS dominant_risk,
    count(*) AS reading_count,
    count(aqi_value) AS indexed_count
FROM dated
GROUP BY city, report_date
