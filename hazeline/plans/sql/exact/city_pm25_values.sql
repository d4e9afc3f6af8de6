-- The PM2.5 values of each city and day, and of each city, in ascending order.
SELECT city, recorded_at::DATE AS report_date, list(pm25 ORDER BY pm25) AS ascending
FROM silver_history
WHERE city IS NOT NULL AND recorded_at IS NOT NULL AND NOT isnan(pm25)
GROUP BY city, ROLLUP (report_date)
