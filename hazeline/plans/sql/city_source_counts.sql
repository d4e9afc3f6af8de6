SELECT
    city,
    if(city IS NULL, NULL, row_number() OVER (ORDER BY city NULLS LAST)) AS picker_position,
    count(*) FILTER (source = 'iot_simulator') AS sensor_rows,
    count(*) FILTER (source = 'openaq_v3') AS station_rows,
    count(*) AS total_rows
FROM silver_history
GROUP BY city
