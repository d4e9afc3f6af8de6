SELECT fetch_id, location_id, instrument_id, pollutant_type, unit
FROM ({{shared/instrument_mentions}})
QUALIFY row_number() OVER (
    PARTITION BY fetch_id, location_id, instrument_id ORDER BY entry_no DESC, sensor_no DESC
) = 1
