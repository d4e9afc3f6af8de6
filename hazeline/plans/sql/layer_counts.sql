SELECT 'bronze_sensors' AS layer, count(*) AS row_count FROM sensor_readings
UNION ALL SELECT 'bronze_stations', count(*) FROM station_readings
UNION ALL SELECT 'silver', count(*) FROM silver_history
UNION ALL SELECT 'gold', count(*) FROM ({{silver_to_gold}})
