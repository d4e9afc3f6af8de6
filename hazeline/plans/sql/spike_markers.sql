SELECT * EXCLUDE (is_anomaly) FROM ({{sensor_trend}}) WHERE is_anomaly
