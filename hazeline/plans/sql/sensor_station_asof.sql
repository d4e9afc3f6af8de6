WITH silver AS ({{shared/silver}}), points AS (
    SELECT city, recorded_at AS reference_at, avg(pm25) AS reference_pm25
    FROM silver
    WHERE source = 'openaq_v3' AND pm25 IS NOT NULL
    GROUP BY ALL
)
SELECT clean_id, sensor_id, silver.city, recorded_at, pm25, reference_at, reference_pm25
FROM silver LEFT JOIN points
    ON silver.city = points.city
    AND reference_at BETWEEN recorded_at - INTERVAL 3 HOUR AND recorded_at
WHERE source = 'iot_simulator'
QUALIFY row_number() OVER (PARTITION BY clean_id ORDER BY reference_at DESC) = 1
