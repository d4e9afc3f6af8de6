SELECT kept.reading_id, silver.*
FROM ({{sensor_silver}}) AS silver JOIN ({{shared/kept_sensor_readings}}) AS kept
    ON silver.sensor_id IS NOT DISTINCT FROM kept.sensor_id
    AND silver.recorded_at IS NOT DISTINCT FROM kept.recorded_at
