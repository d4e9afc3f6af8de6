WITH measured AS ({{shared/sensor_hours}}), gaps AS (
    SELECT
        *,
        lead(pm25) OVER in_order AS next_pm25,
        date_diff('hour', hour_start, lead(hour_start) OVER in_order) AS hours_apart
    FROM measured
    WINDOW in_order AS (PARTITION BY sensor_id ORDER BY hour_start)
)
SELECT *, false AS is_filled FROM measured
UNION ALL
SELECT
    sensor_id, hour_start + to_hours(step), pm25 + (next_pm25 - pm25) * step / hours_apart, 0, true
FROM gaps JOIN range(1, 4) AS steps (step) ON step < hours_apart
WHERE hours_apart <= 4
