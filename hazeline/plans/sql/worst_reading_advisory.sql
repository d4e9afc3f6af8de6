SELECT
    clean_id, city, aqi_value, aqi_category, health_risk, recorded_at,
    coalesce(advice, '—') AS advice
FROM ({{shared/silver}}) LEFT JOIN health_advisories USING (aqi_category)
WHERE city IS NOT NULL
ORDER BY aqi_value DESC NULLS LAST, clean_id DESC
LIMIT 1
