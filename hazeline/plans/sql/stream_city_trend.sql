SELECT
    city,
    date_trunc('hour', recorded_at) - to_hours(back) AS window_start,
    window_start + INTERVAL 6 HOUR AS window_end,
    avg(aqi_value) AS avg_aqi,
    max(aqi_value) AS max_aqi,
    count(*) AS reading_count
FROM ({{shared/silver}}), range(6) AS earlier (back)
WHERE city IS NOT NULL AND recorded_at IS NOT NULL AND aqi_value IS NOT NULL
GROUP BY city, window_start
