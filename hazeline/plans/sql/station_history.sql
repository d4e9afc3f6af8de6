WITH readings AS (
    SELECT
        location_id, station_name, ingested_at, raw_id,
        if(isnan(latitude), NULL, latitude) AS latitude,
        if(isnan(longitude), NULL, longitude) AS longitude
    FROM station_readings
    WHERE location_id IS NOT NULL
), compared AS (
    SELECT
        *,
        row_number() OVER stored AS place,
        count(*) OVER (PARTITION BY location_id) AS total,
        station_name IS DISTINCT FROM lag(station_name) OVER stored AS renamed,
        latitude IS DISTINCT FROM lag(latitude) OVER stored
            OR longitude IS DISTINCT FROM lag(longitude) OVER stored AS moved
    FROM readings
    WINDOW stored AS (PARTITION BY location_id ORDER BY ingested_at, raw_id)
)
SELECT
    location_id,
    row_number() OVER versions AS version_no,
    station_name, latitude, longitude,
    ingested_at AS valid_from,
    lead(ingested_at) OVER versions AS valid_to,
    CASE
        WHEN place = 1 THEN 'first'
        WHEN renamed AND moved THEN 'both'
        WHEN renamed THEN 'renamed'
        ELSE 'moved'
    END AS change_type,
    coalesce(lead(place) OVER versions, total + 1) - place AS row_count
FROM compared
WHERE place = 1 OR renamed OR moved
WINDOW versions AS (PARTITION BY location_id ORDER BY place)
