WITH choice AS (
    SELECT city FROM city_centroids WHERE list_order IN (1, 3, 4)
), silver AS (
    SELECT * FROM ({{shared/silver}}) WHERE city IN (FROM choice) OR NOT EXISTS (FROM choice)
)
SELECT
    total_readings,
    mean AS avg_pm25,
    if(mean IS NULL, 0, 1 + len([b FOR b IN [50, 100, 150, 200, 300] IF 2 * mean > b]))::INTEGER
        AS pm25_band,
    critical_pct,
    spikes_last_hour
FROM (SELECT *, round(avg_pm25, 6) AS mean FROM ({{shared/snapshot}}))
