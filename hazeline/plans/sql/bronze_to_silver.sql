-- Without `clean_id` and `processed_at`, whose values are arbitrary.
SELECT * FROM ({{sensor_silver}})
UNION ALL
SELECT * FROM ({{station_silver}})
