-- The sensor rows of `silver` with their sensor's median and spike flag, and the newest time.
WITH readings AS (
    SELECT * FROM silver WHERE source = 'iot_simulator' AND sensor_id IS NOT NULL
), sorted AS (
    SELECT sensor_id, list(pm25 ORDER BY pm25) AS v FROM readings WHERE pm25 IS NOT NULL GROUP BY 1
), medians AS (
    SELECT sensor_id, {{shared/median_of_list}} AS median_pm25 FROM sorted
)
SELECT
    *,
    coalesce(median_pm25 > 0 AND pm25 >= 2 * median_pm25, false) AS is_anomaly,
    max(recorded_at) OVER () AS newest_at
FROM readings LEFT JOIN medians USING (sensor_id)
