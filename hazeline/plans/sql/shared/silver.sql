-- Stored Silver with NaN as null.
SELECT * REPLACE (
    if(isnan(pm25), NULL, pm25) AS pm25,
    if(isnan(pm10), NULL, pm10) AS pm10,
    if(isnan(co2_ppm), NULL, co2_ppm) AS co2_ppm,
    if(isnan(aqi_value), NULL, aqi_value) AS aqi_value,
    if(isnan(latitude), NULL, latitude) AS latitude,
    if(isnan(longitude), NULL, longitude) AS longitude
)
FROM silver_history
