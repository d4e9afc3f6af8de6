WITH sensor_days AS (
    SELECT
        city, recorded_at::DATE AS report_date, sensor_id,
        round(avg(aqi_value), 6) AS mean_aqi, count(*) AS reading_count
    FROM ({{shared/silver}})
    WHERE source = 'iot_simulator' AND COLUMNS('sensor_id|city|recorded_at|aqi_value') IS NOT NULL
    GROUP BY ALL
)
SELECT
    city,
    report_date,
    row_number() OVER (PARTITION BY city, report_date ORDER BY mean_aqi DESC, sensor_id)::INTEGER
        AS sensor_rank,
    sensor_id, mean_aqi, reading_count
FROM sensor_days
QUALIFY sensor_rank <= 3
