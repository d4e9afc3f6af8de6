"""Plans that ingest landed device messages, CSV lines and station JSON into Bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazeline.analytics import audits
from hazeline.jobs.bronze import ingest_stations, load_csv_lines
from hazeline.operators.cleaning import (
    normalize_timestamps,
    warn_unparseable_timestamps,
    with_report_date,
)
from hazeline.sources import station_json
from hazeline.sources.inputs import input_path, read_csv_feed, read_input
from hazeline.sources.lake import Lake


def normalize_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each device message's raw timestamp into a UTC timestamp and date (null if invalid)."""
    raw_df = read_input(spark, data_dir, "device_feed").selectExpr(
        "message_id", "recorded_at AS recorded_text", "recorded_at"
    )
    parsed_df = with_report_date(normalize_timestamps(raw_df))
    warn_unparseable_timestamps(
        *parsed_df.selectExpr("count_if(recorded_at IS NULL)", "count(*)").first()
    )
    return parsed_df


def sensor_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sensor CSV into Bronze and return the valid, typed rows with raw timestamps."""
    records = _load_feed(spark, data_dir, "sensors")
    renamed_df = records.withColumnRenamed("recorded_at", "recorded_text")
    return normalize_timestamps(
        renamed_df.withColumn("recorded_at", col("recorded_text"))
    )


def station_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the station CSV into Bronze and return the valid, typed rows."""
    return normalize_timestamps(_load_feed(spark, data_dir, "stations"))


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each station in the default country."""
    return station_json.scan_stations(spark, input_path(data_dir, "station_pages"))


def station_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parameter measured by each station instrument, per fetch run."""
    stations = station_json.flatten_stations(
        read_input(spark, data_dir, "station_pages")
    )
    return station_json.explode_station_sensors(stations)


def station_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measurements from all successful latest-values requests."""
    measurements = station_json.scan_measurements(
        spark, input_path(data_dir, "station_responses")
    )
    return measurements.drop("fetch_id", "fetched_at")


def station_json_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load station JSON into the Bronze CSV and table, and return the rows with raw timestamps."""
    pages, responses = _read_station_json(spark, data_dir)
    return ingest_stations(
        Lake.scratch(spark), pages, responses, table_load="append"
    ).rows


def fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listed stations, failed requests and readings loaded into Bronze, per fetch run."""
    return audits.fetch_audit(*_read_station_json(spark, data_dir))


def _read_station_json(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_input(spark, data_dir, name)
        for name in ("station_pages", "station_responses")
    ]


def _load_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return load_csv_lines(
        Lake.scratch(spark), feed, read_csv_feed(spark, data_dir, feed)
    ).rows
