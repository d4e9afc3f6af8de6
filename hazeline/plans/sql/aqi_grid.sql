WITH points AS (
    SELECT recorded_at::DATE AS report_date, latitude, longitude, avg(aqi_value) AS aqi
    FROM ({{shared/silver}})
    WHERE source = 'openaq_v3' AND recorded_at IS NOT NULL AND aqi_value IS NOT NULL
        AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    GROUP BY ALL
), reached AS (
    SELECT
        *,
        (floor(latitude * 10) + north)::INTEGER AS cell_y,
        (floor(longitude * 10) + east)::INTEGER AS cell_x,
        round(
            sqrt(((cell_y + 0.5) / 10 - latitude) ^ 2 + ((cell_x + 0.5) / 10 - longitude) ^ 2), 9
        ) AS distance
    FROM points, range(-5, 6) AS rows_around (north), range(-5, 6) AS columns_around (east)
)
SELECT
    report_date, cell_y, cell_x, count(*) AS point_count,
    weighted_avg(aqi, 1 / greatest(distance, 0.01) ^ 2) AS grid_aqi
FROM reached
WHERE distance <= 0.25
GROUP BY report_date, cell_y, cell_x
