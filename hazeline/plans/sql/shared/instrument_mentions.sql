WITH mentions AS (
    SELECT *, unnest(sensors) AS sensor, generate_subscripts(sensors, 1) AS sensor_no
    FROM ({{shared/station_entries}})
)
SELECT
    * EXCLUDE (sensors, sensor),
    (sensor ->> 'id')::BIGINT AS instrument_id,
    sensor ->> '$.parameter.name' AS pollutant_type,
    sensor ->> '$.parameter.units' AS unit
FROM mentions
WHERE instrument_id IS NOT NULL
