WITH ranking AS (
    SELECT
        city,
        sum(reading_count)::BIGINT AS gold_readings,
        count(avg_aqi) AS day_count,
        round(avg(avg_aqi), 6) AS mean_aqi,
        row_number() OVER (ORDER BY mean_aqi DESC NULLS LAST, city) AS aqi_rank
    FROM ({{gold_recent_days}})
    GROUP BY city
)
SELECT
    city,
    total_readings,
    coalesce(gold_readings, 0) AS gold_readings,
    coalesce(day_count, 0) AS day_count,
    mean_aqi,
    aqi_rank,
    if(mean_aqi IS NULL, 0, 1 + len([b FOR b IN [50, 100, 150, 200, 300] IF mean_aqi > b]))::INTEGER
        AS display_band,
    'Stored tables' AS origin
FROM (SELECT city, count(*) AS total_readings FROM silver_history GROUP BY city)
LEFT JOIN ranking USING (city)
WHERE city IS NOT NULL
