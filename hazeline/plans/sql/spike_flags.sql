WITH silver AS ({{shared/silver}})
SELECT clean_id, sensor_id, recorded_at, pm25, median_pm25, is_anomaly FROM ({{shared/flagged}})
