WITH band AS (
    SELECT * FROM ({{shared/kept_sensor_readings}}), LATERAL ({{shared/closed_index}})
), ladder AS (
    SELECT * FROM ({{shared/last_ingested_sensor_readings}}), LATERAL ({{shared/ladder_index}})
)
SELECT
    band.sensor_id, band.recorded_at,
    band.reading_id AS band_reading_id, band.pm25 AS band_pm25,
    band.aqi_value AS band_aqi, band.category AS band_category,
    ladder.reading_id AS ladder_reading_id, ladder.pm25 AS ladder_pm25,
    ladder.aqi_value AS ladder_aqi, ladder.category AS ladder_category
FROM band JOIN ladder
    ON band.sensor_id IS NOT DISTINCT FROM ladder.sensor_id
    AND band.recorded_at IS NOT DISTINCT FROM ladder.recorded_at
WHERE (band.pm25, band.aqi_value, band.category) <> (ladder.pm25, ladder.aqi_value, ladder.category)
