WITH pages AS (
    SELECT fetch_id, json_extract({{shared/json_body}}, '$.results') AS results FROM station_pages
)
SELECT
    fetch_id,
    coalesce(json_type(results) = 'ARRAY', false) AS page_readable,
    coalesce(json_array_length(results), 0)::BIGINT AS stations_listed,
    (SELECT count(*) FROM station_responses WHERE fetch_id = pages.fetch_id) AS responses,
    (
        SELECT count(*)
        FROM station_responses
        WHERE fetch_id = pages.fetch_id
            AND (http_status IS NULL OR http_status >= 400 OR {{shared/json_body}} IS NULL)
    ) AS failed_responses,
    (SELECT count(*) FROM ({{shared/measurements}}) WHERE fetch_id = pages.fetch_id)
        AS measurements,
    (SELECT count(*) FROM ({{shared/station_bronze}}) WHERE fetch_id = pages.fetch_id)
        AS bronze_rows
FROM pages
