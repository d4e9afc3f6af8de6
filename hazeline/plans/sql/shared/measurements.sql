WITH answered AS (
    SELECT *, json_extract({{shared/json_body}}, '$.results[*]') AS entries
    FROM station_responses
    WHERE http_status < 400
), entries AS (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no FROM answered
)
SELECT
    response_id,
    entry_no::INTEGER AS entry_no,
    try_cast(regexp_extract(request_path, '^/locations/(-?\d+)/latest$', 1) AS BIGINT)
        AS location_id,
    coalesce(nullif((entry ->> 'sensorsId')::BIGINT, 0), (entry ->> 'sensors_id')::BIGINT)
        AS instrument_id,
    CASE WHEN json_type(entry, 'value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (entry ->> 'value')::DOUBLE
    END AS pollutant_value,
    coalesce(nullif(entry ->> '$.datetime.utc', ''), entry ->> '$.datetime.local') AS recorded_text,
    request_path,
    fetch_id,
    fetched_at
FROM entries
