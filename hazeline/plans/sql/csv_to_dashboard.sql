WITH silver_history AS MATERIALIZED (
    {{csv_to_silver}}
), lines AS (
    SELECT feed, count(*) - count(DISTINCT file_name) AS n FROM bronze_csv_lines GROUP BY feed
), worst AS (
    SELECT city AS worst_city, round(avg(avg_aqi), 6) AS worst_city_aqi
    FROM ({{dashboard_csv_fallback}})
    GROUP BY city
    ORDER BY worst_city_aqi DESC NULLS LAST, city
    LIMIT 1
)
SELECT
    'Local CSV' AS origin,
    coalesce((SELECT n FROM lines WHERE feed = 'sensors'), 0) AS bronze_sensor_rows,
    coalesce((SELECT n FROM lines WHERE feed = 'stations'), 0) AS bronze_station_rows,
    (SELECT count(*) FROM silver_history) AS silver_rows,
    NULL::BIGINT AS gold_rows,
    total_readings, avg_pm25, critical_pct, worst_city, worst_city_aqi,
    (SELECT max(aqi_value) FROM silver_history WHERE city IS NOT NULL) AS top_aqi,
    spikes_last_hour
FROM ({{stream_monitor}}) LEFT JOIN worst ON true
