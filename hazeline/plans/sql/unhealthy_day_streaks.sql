WITH unhealthy AS (
    SELECT
        *, report_date - row_number() OVER (PARTITION BY city ORDER BY report_date)::INTEGER AS run
    FROM ({{silver_to_gold}})
    WHERE avg_aqi > 150
)
SELECT
    city,
    min(report_date) AS first_date,
    max(report_date) AS last_date,
    count(*)::INTEGER AS day_count,
    max(avg_aqi) AS peak_aqi,
    first(report_date ORDER BY avg_aqi DESC, report_date) AS peak_date
FROM unhealthy
GROUP BY city, run
