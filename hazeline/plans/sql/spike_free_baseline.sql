WITH RECURSIVE passes AS (
    SELECT sensor_id, list(pm25 ORDER BY pm25) AS v, count(*) AS readings, 0 AS rounds
    FROM ({{shared/silver}})
    WHERE source = 'iot_simulator' AND sensor_id IS NOT NULL AND pm25 BETWEEN 0 AND 500
    GROUP BY sensor_id
    UNION ALL
    SELECT sensor_id, [x FOR x IN v IF x < 2 * middle], readings, rounds + 1
    FROM (SELECT *, {{shared/median_of_list}} AS middle FROM passes)
    WHERE middle > 0 AND v[-1] >= 2 * middle
)
SELECT
    sensor_id, {{shared/median_of_list}} AS baseline_pm25, list_avg(v) AS background_mean,
    len(v) AS kept_rows, readings - len(v) AS spike_rows, rounds
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY sensor_id)
