-- The rows, distinct sensors and distinct readings at each grain.
SELECT
    CASE WHEN report_date IS NULL THEN 'all' WHEN city IS NULL THEN 'day' ELSE 'city_day' END
        AS grain,
    city,
    report_date,
    count(*) AS row_count,
    count(DISTINCT sensor_id) AS active_sensors,
    count(DISTINCT (sensor_id, recorded_at)) AS distinct_readings
FROM (SELECT *, recorded_at::DATE AS report_date FROM sensor_readings)
WHERE COLUMNS('sensor_id|city|recorded_at') IS NOT NULL
GROUP BY ROLLUP (report_date, city)
HAVING count(*) > 0
