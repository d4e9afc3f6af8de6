WITH positions AS (
    SELECT
        location_id,
        if(isnan(latitude), NULL, latitude) AS latitude,
        if(isnan(longitude), NULL, longitude) AS longitude,
        count(*) AS reading_count
    FROM station_readings
    GROUP BY ALL
)
SELECT
    location_id, s.latitude, s.longitude,
    city AS nearest_city, sqrt(squared) AS distance_deg, reading_count
FROM positions AS s
LEFT JOIN LATERAL (
    SELECT city, (c.latitude - s.latitude) ^ 2 + (c.longitude - s.longitude) ^ 2 AS squared
    FROM city_centroids AS c
    WHERE isfinite(s.latitude) AND isfinite(s.longitude)
    ORDER BY squared, list_order, city
    LIMIT 1
) ON true
