SELECT
    message_id, recorded_text, {{shared/utc_time}} AS recorded_at, recorded_at::DATE AS report_date
FROM (SELECT message_id, recorded_at AS recorded_text FROM device_feed)
