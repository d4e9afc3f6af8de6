SELECT
    (SELECT count(*) FROM sensor_readings) AS bronze_sensor_rows,
    (SELECT count(*) FROM station_readings) AS bronze_station_rows,
    count(*) FILTER (source = 'iot_simulator') AS silver_sensor_rows,
    count(*) FILTER (source = 'openaq_v3') AS silver_station_rows,
    count(*) AS silver_rows,
    count(*) FILTER (recorded_at IS NULL) AS timeless_rows,
    count(*) FILTER (recent) AS recent_rows,
    count(DISTINCT (city, recorded_at::DATE)) FILTER (recent AND city IS NOT NULL) AS gold_rows
FROM (SELECT *, recorded_at >= '2025-03-21 18:00:00' AS recent FROM ({{bronze_to_silver}}))
