WITH bands (below, c_lo, c_hi, i_lo, i_hi, category, risk) AS (VALUES
    ('-inf'::DOUBLE, 0.0::DOUBLE, 9.0::DOUBLE, 0, 50, 'Good', 'LOW'),
    (9.0, 9.1, 35.4, 51, 100, 'Moderate', 'LOW'),
    (35.4, 35.5, 55.4, 101, 150, 'Unhealthy for Sensitive', 'MEDIUM'),
    (55.4, 55.5, 125.4, 151, 200, 'Unhealthy', 'HIGH'),
    (125.4, 125.5, 225.4, 201, 300, 'Very Unhealthy', 'HIGH'),
    (225.4, 225.5, 325.4, 301, 500, 'Hazardous', 'CRITICAL')
), capped AS (
    SELECT *, if(isfinite(pm25), least(pm25, 325.4), NULL) AS c FROM ({{shared/silver}})
), silver AS (
    SELECT
        capped.* REPLACE (
            coalesce(
                round(round(((i_hi - i_lo) / (c_hi - c_lo) * (c - c_lo) + i_lo) * 1e6) / 1e5) / 10,
                capped.aqi_value
            ) AS aqi_value,
            coalesce(risk, capped.health_risk) AS health_risk
        ),
        category IS NOT NULL AND category IS DISTINCT FROM aqi_category AS relabelled
    FROM capped LEFT JOIN bands ON c > below AND c <= c_hi
), changes AS (
    SELECT city, recorded_at::DATE AS report_date, count(*) FILTER (relabelled) AS relabelled_rows
    FROM silver
    GROUP BY ALL
)
SELECT
    restated.*,
    published.avg_aqi AS previous_avg_aqi,
    published.dominant_risk AS previous_risk,
    relabelled_rows
FROM ({{shared/gold}}) AS restated
JOIN ({{silver_to_gold}}) AS published USING (city, report_date)
JOIN changes USING (city, report_date)
