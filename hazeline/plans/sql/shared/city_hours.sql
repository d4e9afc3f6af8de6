SELECT city, hour_start, avg(pm25) AS pm25
FROM ({{shared/plausible_silver}})
WHERE city IS NOT NULL
GROUP BY ALL
