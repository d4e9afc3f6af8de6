SELECT * EXCLUDE (location_id, value_count) FROM ({{stream_station_silver}})
