WITH instruments AS (
    SELECT *
    FROM ({{shared/instrument_mentions}})
    QUALIFY sensor_no = max(sensor_no) OVER (PARTITION BY fetch_id, entry_no, instrument_id)
)
SELECT
    location_id, station_name, city, country_code, latitude, longitude,
    pollutant_type, pollutant_value, unit, recorded_text, fetch_id
FROM instruments JOIN ({{shared/measurements}}) USING (fetch_id, location_id, instrument_id)
WHERE pollutant_type IN ('pm25', 'pm10', 'co2')
    AND request_path = '/locations/' || location_id || '/latest'
