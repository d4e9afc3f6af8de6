WITH sensor_readings AS MATERIALIZED (
    SELECT *, message_id AS reading_id FROM ({{shared/device_readings}})
), station_readings AS MATERIALIZED (
    SELECT *, {{shared/utc_time}} AS recorded_at FROM ({{shared/station_bronze}})
), silver_history AS MATERIALIZED (
    {{bronze_to_silver}}
)
SELECT
    (SELECT count(*) FROM sensor_readings) AS bronze_sensor_rows,
    (SELECT count(*) FROM station_readings) AS bronze_station_rows,
    (SELECT count(*) FROM silver_history) AS silver_rows,
    (SELECT count(*) FROM ({{silver_to_gold}})) AS gold_rows,
    total_readings, avg_pm25, critical_pct,
    worst.city AS worst_city, worst.mean_aqi AS worst_city_aqi,
    (SELECT max(aqi_value) FROM silver_history WHERE city IS NOT NULL) AS top_aqi,
    spikes_last_hour
FROM ({{stream_monitor}}) LEFT JOIN ({{worst_city}}) AS worst ON true
