-- The city hours that get a forecast.
WITH hours AS (
    SELECT city, hour_start, avg(pm25) AS pm25
    FROM ({{shared/plausible_silver}}) SEMI JOIN city_centroids USING (city)
    GROUP BY ALL
)
SELECT city, later.hour_start, later.pm25 AS actual_pm25, earlier.pm25 AS previous_pm25
FROM hours AS later JOIN hours AS earlier USING (city)
WHERE later.hour_start = earlier.hour_start + INTERVAL 1 HOUR AND later.hour_start >= '2025-03-01'
