WITH days AS (
    SELECT city, round(avg(pm25), 6) AS pm25, count(*) >= 18 AS judged
    FROM ({{shared/city_hours}})
    GROUP BY city, hour_start::DATE
)
SELECT
    city,
    count(*) FILTER (judged) AS judged_days,
    count(*) FILTER (NOT judged) AS incomplete_days,
    count(*) FILTER (judged AND pm25 > 35) AS exceeded_days,
    max(pm25) FILTER (judged) AS highest_pm25,
    100 * exceeded_days / nullif(judged_days, 0) AS exceeded_pct
FROM days
GROUP BY city
