WITH RECURSIVE stations AS (
    SELECT
        location_id,
        arg_max(latitude, raw_id) AS latitude,
        arg_max(longitude, raw_id) AS longitude
    FROM station_readings
    WHERE location_id IS NOT NULL
        AND if(isnan(latitude), NULL, latitude) BETWEEN -90 AND 90
        AND if(isnan(longitude), NULL, longitude) BETWEEN -180 AND 180
    GROUP BY location_id
), links AS (
    SELECT a.location_id AS one, b.location_id AS other
    FROM stations AS a JOIN stations AS b
        ON round(sqrt((a.latitude - b.latitude) ^ 2 + (a.longitude - b.longitude) ^ 2), 9) <= 0.002
), reached (location_id, member) AS (
    SELECT one, other FROM links
    UNION
    SELECT location_id, other FROM reached JOIN links ON member = one
)
SELECT location_id, latitude, longitude, min(member) AS site_id, count(*) AS site_size
FROM stations JOIN reached USING (location_id)
GROUP BY ALL
