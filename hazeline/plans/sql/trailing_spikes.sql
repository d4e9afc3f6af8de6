WITH readings AS (
    SELECT *, recorded_at::DATE AS report_date
    FROM ({{shared/silver}})
    WHERE source = 'iot_simulator' AND COLUMNS('sensor_id|recorded_at|pm25') IS NOT NULL
), weeks AS (
    SELECT sensor_id, today.report_date, list(pm25 ORDER BY pm25) AS v
    FROM (SELECT DISTINCT sensor_id, report_date FROM readings) AS today
    JOIN readings AS earlier USING (sensor_id)
    WHERE today.report_date - earlier.report_date BETWEEN 1 AND 7
    GROUP BY ALL
), baselines AS (
    SELECT
        sensor_id, report_date, {{shared/median_of_list}} AS baseline_pm25, len(v) AS baseline_rows
    FROM weeks
)
SELECT clean_id, sensor_id, recorded_at, pm25, baseline_pm25, baseline_rows
FROM readings JOIN baselines USING (sensor_id, report_date)
WHERE baseline_rows >= 24 AND baseline_pm25 > 0 AND pm25 >= 2 * baseline_pm25
