SELECT *, {{shared/utc_time}} AS recorded_at
FROM (
    SELECT
        line_id, f[1] AS sensor_id, f[2] AS city, f[3] AS zone_type,
        n[4] AS pm25, n[5] AS pm10, n[6] AS co2_ppm, n[7] AS temperature_c, n[8] AS humidity_pct,
        n[9] AS wind_speed_kmh, n[10] AS aqi_value, f[11] AS severity, f[12] AS recorded_text
    FROM ({{shared/csv_fields}})
    WHERE feed = 'sensors' AND len(f) = 12 AND list_bool_and(is_number[4:10])
)
