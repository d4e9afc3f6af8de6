SELECT
    *,
    row_number() OVER (ORDER BY mean_aqi DESC NULLS LAST, city) AS aqi_rank,
    if(mean_aqi IS NULL, 0, 1 + len([b FOR b IN [50, 100, 150, 200, 300] IF mean_aqi > b]))::INTEGER
        AS display_band
FROM (
    SELECT city, round(avg(avg_aqi), 6) AS mean_aqi, count(avg_aqi) AS day_count
    FROM ({{silver_to_gold}})
    GROUP BY city
)
