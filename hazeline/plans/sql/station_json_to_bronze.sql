SELECT * EXCLUDE (fetch_id, recorded_text), recorded_text AS recorded_at
FROM ({{shared/station_bronze}})
