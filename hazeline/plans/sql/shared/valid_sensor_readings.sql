SELECT * REPLACE (if(isnan(pm10), NULL, pm10) AS pm10)
FROM sensor_readings
WHERE NOT isnan(aqi_value)
    AND pm25 BETWEEN 0 AND 500
    AND co2_ppm BETWEEN 400 AND 2000
    AND humidity_pct BETWEEN 0 AND 100
    AND NOT isnan(pm25 + co2_ppm + humidity_pct)
