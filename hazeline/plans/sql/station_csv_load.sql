SELECT * EXCLUDE (recorded_text), {{shared/utc_time}} AS recorded_at
FROM (
    SELECT
        line_id, try_cast(f[1] AS BIGINT) AS location_id, f[2] AS station_name, f[3] AS city,
        f[4] AS country_code, n[5] AS latitude, n[6] AS longitude, f[7] AS pollutant_type,
        n[8] AS pollutant_value, f[9] AS unit, f[10] AS recorded_text
    FROM ({{shared/csv_fields}})
    WHERE feed = 'stations' AND len(f) = 10 AND is_number[5] AND is_number[6] AND is_number[8]
        AND (f[1] IS NULL OR regexp_full_match(f[1], '[+-]?\d+') AND location_id IS NOT NULL)
)
