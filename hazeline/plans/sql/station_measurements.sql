SELECT * EXCLUDE (request_path, fetch_id, fetched_at) FROM ({{shared/measurements}})
