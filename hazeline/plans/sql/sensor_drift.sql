WITH hours AS (
    SELECT
        city,
        sensor_id,
        date_trunc('month', recorded_at)::DATE AS period_start,
        epoch(date_trunc('hour', recorded_at)) / 86400 AS day,
        ln(avg(pm25) FILTER (pm25 > 0 AND pm25 <= 500)) AS y
    FROM ({{shared/silver}})
    WHERE source = 'iot_simulator' AND sensor_id IS NOT NULL
    GROUP BY ALL
), ratios AS (
    SELECT
        *,
        CASE WHEN city IS NOT NULL AND day IS NOT NULL AND count(y) OVER peers >= 3
            THEN y - median(y) OVER peers
        END AS excess
    FROM hours
    WINDOW peers AS (PARTITION BY city, day)
)
SELECT
    city,
    sensor_id,
    period_start,
    count(excess) AS hour_count,
    if(hour_count >= 72, 100 * (exp(regr_slope(excess, day)) - 1), NULL) AS drift_pct_per_day,
    if(hour_count >= 72 AND round(stddev_pop(excess), 9) > 0, regr_r2(excess, day), NULL)
        AS trend_share,
    CASE
        WHEN city IS NULL THEN 'no city'
        WHEN period_start IS NULL THEN 'no time'
        WHEN count(y) < 72 THEN 'too few hours'
        WHEN hour_count < 72 THEN 'too few other sensors'
    END AS not_judged
FROM ratios
GROUP BY city, sensor_id, period_start
