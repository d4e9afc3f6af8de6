-- The lags in seconds of each feed and day, in ascending order.
SELECT
    feed,
    ingested_at::DATE AS ingest_date,
    list_sort(list(epoch_us(ingested_at - recorded_at) / 1e6)) AS ascending
FROM (
    SELECT 'sensors' AS feed, recorded_at, ingested_at FROM sensor_readings
    UNION ALL
    SELECT 'stations', recorded_at, ingested_at FROM station_readings
)
WHERE recorded_at IS NOT NULL
GROUP BY ALL
