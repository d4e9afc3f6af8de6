-- The station rows that get an estimate of PM2.5.
SELECT clean_id, pm10, if(isfinite(pm25), pm25, NULL) AS known_pm25
FROM silver_history
WHERE source = 'openaq_v3' AND pm10 > 0 AND isfinite(pm10) AND recorded_at IS NOT NULL
    AND (known_pm25 IS NULL OR recorded_at >= '2025-03-02')
