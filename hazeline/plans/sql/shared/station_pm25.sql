SELECT raw_id, if(isnan(pollutant_value), NULL, pollutant_value) AS pm25
FROM station_readings
WHERE pollutant_type = 'pm25'
