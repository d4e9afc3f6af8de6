WITH worst AS (
    SELECT *, count(*) OVER (PARTITION BY city) AS readings
    FROM ({{shared/silver}})
    WHERE aqi_value IS NOT NULL
        AND recorded_at >= (SELECT max(recorded_at) FROM silver_history) - INTERVAL 6 HOUR
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY aqi_value DESC, clean_id DESC) = 1
)
SELECT
    city, coalesce(readings, 0) AS current_readings, aqi_value, aqi_category, recorded_at,
    coalesce(advice, '—') AS advice
FROM city_centroids LEFT JOIN worst USING (city) LEFT JOIN health_advisories USING (aqi_category)
