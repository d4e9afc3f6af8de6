WITH listed AS (
    SELECT fetch_id, fetched_at, json_extract({{shared/json_body}}, '$.results[*]') AS entries
    FROM station_pages
), entries AS (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no FROM listed
)
SELECT
    fetch_id,
    fetched_at,
    entry_no,
    (entry ->> 'id')::BIGINT AS location_id,
    entry ->> 'name' AS station_name,
    coalesce(nullif(entry ->> 'locality', ''), entry ->> 'name') AS city,
    coalesce(entry ->> '$.country.code', 'PK') AS country_code,
    (entry ->> '$.coordinates.latitude')::DOUBLE AS latitude,
    (entry ->> '$.coordinates.longitude')::DOUBLE AS longitude,
    json_extract(entry, '$.sensors[*]') AS sensors
FROM entries
WHERE location_id IS NOT NULL
