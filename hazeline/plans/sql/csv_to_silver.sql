-- Without `processed_at`, whose value is arbitrary.
WITH sensor_readings AS (
    SELECT * REPLACE (recorded_text AS recorded_at), line_id AS reading_id
    FROM ({{sensor_csv_load}})
), station_readings AS (
    {{station_csv_load}}
)
SELECT * EXCLUDE (recorded_text), {{shared/utc_time}} AS recorded_at
FROM (SELECT * RENAME (recorded_at AS recorded_text) FROM ({{sensor_silver}}))
UNION ALL
SELECT * FROM ({{station_silver}})
