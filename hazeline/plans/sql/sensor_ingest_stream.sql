-- Without `reading_id` and `ingested_at`, whose values are arbitrary.
SELECT * EXCLUDE (message_id) FROM ({{shared/device_readings}})
