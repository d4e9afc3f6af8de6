WITH station_days AS (
    SELECT
        location_id,
        recorded_at::DATE AS report_date,
        avg(pollutant_value) AS mean_pm25,
        arg_max(latitude, raw_id) AS y,
        arg_max(longitude, raw_id) AS x
    FROM station_readings
    WHERE pollutant_type = 'pm25' AND pollutant_value > 0 AND isfinite(pollutant_value)
        AND location_id IS NOT NULL AND recorded_at IS NOT NULL
        AND isfinite(latitude) AND isfinite(longitude)
    GROUP BY ALL
), neighbours AS (
    SELECT
        one.location_id,
        report_date,
        other.location_id AS other_id,
        other.mean_pm25 AS other_pm25,
        round(sqrt((one.y - other.y) ^ 2 + (one.x - other.x) ^ 2), 9) AS distance
    FROM station_days AS one JOIN station_days AS other USING (report_date)
    WHERE one.location_id <> other_id AND distance <= 0.25
    QUALIFY row_number() OVER (
        PARTITION BY one.location_id, report_date ORDER BY distance, other_id
    ) <= 3
)
SELECT
    location_id,
    report_date,
    mean_pm25,
    count(other_id)::INTEGER AS neighbour_count,
    first(other_id ORDER BY distance, other_id) AS nearest_location_id,
    avg(other_pm25) AS neighbour_pm25,
    mean_pm25 / avg(other_pm25) AS ratio
FROM station_days LEFT JOIN neighbours USING (location_id, report_date)
GROUP BY location_id, report_date, mean_pm25
