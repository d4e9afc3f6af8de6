SELECT
    (SELECT count(*) FROM silver_history WHERE source = 'iot_simulator') AS sensor_rows,
    (SELECT count(*) FROM silver_history WHERE source = 'openaq_v3') AS station_rows,
    total_readings, avg_pm25, critical_pct,
    worst.city AS worst_city, worst.mean_aqi AS worst_city_aqi,
    aqi_value AS top_aqi, advice, spikes_last_hour
FROM ({{stream_monitor}})
LEFT JOIN ({{worst_city}}) AS worst ON true
LEFT JOIN ({{worst_reading_advisory}}) ON true
