SELECT *, date_trunc('hour', recorded_at) AS hour_start
FROM ({{shared/silver}})
WHERE recorded_at IS NOT NULL AND pm25 BETWEEN 0 AND 500
