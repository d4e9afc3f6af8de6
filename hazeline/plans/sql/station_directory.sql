SELECT
    location_id, station_name, city, country_code, latitude, longitude,
    min(fetched_at) OVER (PARTITION BY location_id) AS first_listed_at,
    max(fetched_at) OVER (PARTITION BY location_id) AS last_listed_at
FROM ({{shared/station_entries}})
WHERE country_code = 'PK'
QUALIFY row_number() OVER (
    PARTITION BY location_id ORDER BY fetched_at DESC, fetch_id DESC, entry_no DESC
) = 1
