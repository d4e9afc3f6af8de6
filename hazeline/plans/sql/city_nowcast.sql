WITH hours AS ({{shared/city_hours}}), recent AS (
    SELECT
        city,
        later.hour_start,
        later.pm25 AS hour_pm25,
        earlier.pm25 AS past_pm25,
        date_diff('hour', earlier.hour_start, later.hour_start) AS age
    FROM hours AS later JOIN hours AS earlier USING (city)
    WHERE age BETWEEN 0 AND 11
), weighed AS (
    SELECT
        *,
        greatest(min(past_pm25) OVER own / nullif(max(past_pm25) OVER own, 0), 0.5) ^ age AS weight
    FROM recent
    WINDOW own AS (PARTITION BY city, hour_start)
), nowcasts AS (
    SELECT city, hour_start, hour_pm25, round(weighted_avg(past_pm25, weight), 6) AS pm25
    FROM weighed
    GROUP BY city, hour_start, hour_pm25
    HAVING count(*) FILTER (age <= 2) >= 2
)
SELECT
    city, hour_start, hour_pm25, pm25 AS nowcast_pm25,
    aqi AS nowcast_aqi, category AS aqi_category, risk AS health_risk
FROM nowcasts, LATERAL ({{shared/ladder_index}})
