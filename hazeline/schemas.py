"""Schemas for all inputs and layers. All timestamps are timezone-naive and represent UTC."""

from collections.abc import Mapping

Columns = Mapping[str, str]

# Values of Silver's `source` column.
SENSOR_SOURCE = "iot_simulator"
STATION_SOURCE = "openaq_v3"

MEASURES_SCHEMA: Columns = {
    "pm25": "double",
    "pm10": "double",
    "co2_ppm": "double",
    "temperature_c": "double",
    "humidity_pct": "double",
    "wind_speed_kmh": "double",
}

SENSOR_READING_SCHEMA: Columns = {
    "sensor_id": "string",
    "city": "string",
    "zone_type": "string",
    **MEASURES_SCHEMA,
    "aqi_value": "double",
    "severity": "string",
    "recorded_at": "timestamp_ntz",
}

STATION_SCHEMA: Columns = {
    "location_id": "bigint",
    "station_name": "string",
    "city": "string",
    "country_code": "string",
    "latitude": "double",
    "longitude": "double",
}

STATION_READING_SCHEMA: Columns = {
    **STATION_SCHEMA,
    "pollutant_type": "string",
    "pollutant_value": "double",
    "unit": "string",
    "recorded_at": "timestamp_ntz",
}

CLEAN_READING_SCHEMA: Columns = {
    "source": "string",
    "city": "string",
    "sensor_id": "string",
    "pm25": "double",
    "pm10": "double",
    "co2_ppm": "double",
    "aqi_value": "double",
    "aqi_category": "string",
    "health_risk": "string",
    "latitude": "double",
    "longitude": "double",
    "recorded_at": "timestamp_ntz",
}

CITY_DAY_SCHEMA: Columns = {
    "city": "string",
    "report_date": "date",
    "avg_aqi": "double",
    "max_aqi": "double",
    "min_aqi": "double",
    "avg_pm25": "double",
    "avg_co2": "double",
    "dominant_risk": "string",
    "reading_count": "bigint",
}

ALERT_SCHEMA: Columns = {
    "city": "string",
    "sensor_id": "string",
    "pm25": "double",
    "aqi_value": "double",
    "severity": "string",
}

# Input tables in a data directory, each stored as NAME.parquet.
INPUT_SCHEMAS: Mapping[str, Columns] = {
    "sensor_readings": {
        "reading_id": "bigint",
        **SENSOR_READING_SCHEMA,
        "ingested_at": "timestamp_ntz",
    },
    "station_readings": {
        "raw_id": "bigint",
        **STATION_READING_SCHEMA,
        "ingested_at": "timestamp_ntz",
    },
    "silver_history": {
        "clean_id": "bigint",
        **CLEAN_READING_SCHEMA,
        "processed_at": "timestamp_ntz",
    },
    "device_feed": {
        "message_id": "bigint",
        "sensor_id": "string",
        **MEASURES_SCHEMA,
        "recorded_at": "string",
        "received_at": "timestamp_ntz",
    },
    "bronze_csv_lines": {
        "line_id": "bigint",
        "feed": "string",
        "file_name": "string",
        "line_text": "string",
    },
    "station_pages": {
        "fetch_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    "station_responses": {
        "response_id": "bigint",
        "fetch_id": "bigint",
        "request_path": "string",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
    "sensor_registry": {"sensor_id": "string", "city": "string", "zone_type": "string"},
    "city_centroids": {
        "city": "string",
        "list_order": "int",
        "latitude": "double",
        "longitude": "double",
    },
    "health_advisories": {"aqi_category": "string", "advice": "string"},
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for readers and CREATE TABLE."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
