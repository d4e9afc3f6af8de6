SELECT city, latitude, longitude, avg(aqi_value) AS mean_aqi, count(*) AS reading_count
FROM ({{shared/silver}})
WHERE city IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY ALL
