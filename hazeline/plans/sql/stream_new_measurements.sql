SELECT
    location_id,
    instrument_id,
    recorded_at,
    last(pollutant_value ORDER BY fetched_at, response_id, entry_no) AS pollutant_value,
    min(fetched_at) AS first_fetched_at,
    count(*) AS times_seen
FROM (SELECT *, {{shared/utc_time}} AS recorded_at FROM ({{shared/measurements}}))
WHERE location_id IS NOT NULL AND instrument_id IS NOT NULL AND recorded_at IS NOT NULL
GROUP BY ALL
