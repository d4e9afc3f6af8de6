"""Streaming plans. Each processes all input in a data directory and returns its final table."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.jobs.dashboard import (
    build_health_summary,
    latest_views,
    refresh_dashboard,
)
from hazeline.schemas import CLEAN_READING_SCHEMA
from hazeline.sources.inputs import read_input, stream_input
from hazeline.sources.lake import BRONZE_SENSORS, Lake
from hazeline.sources.live import LIVE_GOLD, LIVE_SENSOR_SILVER, LIVE_STATION_SILVER
from hazeline.streaming import alerts, boards, flow, ingest, layers, monitor


def sensor_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream device messages into the Bronze sensor table."""
    lake = Lake.scratch(spark)
    messages = stream_input(spark, data_dir, "device_feed")
    registry = read_input(spark, data_dir, "sensor_registry")
    query = ingest.stream_ingest(
        messages, registry, lake, load_table=True, every_seconds=None
    )
    query.awaitTermination()
    return lake.table(BRONZE_SENSORS).read()


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each device message that reports a dangerous pollution level."""
    lake = Lake.scratch(spark)
    messages = stream_input(spark, data_dir, "device_feed")
    registry = read_input(spark, data_dir, "sensor_registry")
    alerts.stream_alerts(
        messages, registry, lake, every_seconds=None
    ).awaitTermination()
    return lake.table(alerts.ALERTS).read()


def stream_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sensor's alerts into episodes with a start, end and peak."""
    lake = Lake.scratch(spark)
    bronze = stream_input(spark, data_dir, "sensor_readings")
    alerts.stream_alert_episodes(bronze, lake, every_seconds=None).awaitTermination()
    return lake.journal(alerts.ALERT_EPISODES).read()


def stream_new_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate polled station measurements, keeping the latest value of each."""
    lake = Lake.scratch(spark)
    responses = stream_input(spark, data_dir, "station_responses")
    ingest.stream_new_measurements(
        responses, lake, every_seconds=None
    ).awaitTermination()
    return lake.journal(ingest.MEASUREMENT_HISTORY).read()


def stream_sensor_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sensor readings into Silver, keeping each row's source Bronze reading ID."""
    lake = Lake.scratch(spark)
    bronze = stream_input(spark, data_dir, "sensor_readings")
    cities = read_input(spark, data_dir, "city_centroids")
    layers.stream_sensor_silver(
        bronze, cities, lake, every_seconds=None
    ).awaitTermination()
    return lake.journal(LIVE_SENSOR_SILVER).read().drop("processed_at")


def stream_station_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream station readings into Silver, with each row's station ID and source value count."""
    lake = Lake.scratch(spark)
    bronze = stream_input(spark, data_dir, "station_readings")
    cities = read_input(spark, data_dir, "city_centroids")
    layers.stream_station_silver(
        bronze, cities, lake, every_seconds=None
    ).awaitTermination()
    silver = lake.journal(LIVE_STATION_SILVER).read()
    return silver.selectExpr(
        "location_id", *CLEAN_READING_SCHEMA, "pm25_count + pm10_count value_count"
    )


def stream_bronze_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update Gold from both Bronze feeds."""
    lake = Lake.scratch(spark)
    layers.stream_bronze_to_gold(
        stream_input(spark, data_dir, "sensor_readings"),
        stream_input(spark, data_dir, "station_readings"),
        read_input(spark, data_dir, "city_centroids"),
        lake,
        every_seconds=None,
    ).awaitTermination()
    return lake.journal(LIVE_GOLD).read()


def stream_city_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the unrounded daily city metrics from Silver."""
    lake = Lake.scratch(spark)
    silver = stream_input(spark, data_dir, "silver_history")
    boards.stream_city_daily(silver, lake, every_seconds=None).awaitTermination()
    return lake.journal(boards.CITY_METRICS).read()


def stream_city_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's AQI over a six-hour window with a one-hour slide."""
    lake = Lake.scratch(spark)
    silver = stream_input(spark, data_dir, "silver_history")
    boards.stream_city_trend(silver, lake, every_seconds=None).awaitTermination()
    return lake.journal(boards.CITY_TREND).read()


def stream_sensor_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest valid reading for each sensor."""
    lake = Lake.scratch(spark)
    messages = stream_input(spark, data_dir, "device_feed")
    registry = read_input(spark, data_dir, "sensor_registry")
    boards.stream_sensor_status(
        messages, registry, lake, every_seconds=None
    ).awaitTermination()
    return lake.journal(boards.SENSOR_STATUS).read()


def stream_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently published headline metrics and spike counts."""
    lake = Lake.scratch(spark)
    silver = stream_input(spark, data_dir, "silver_history")
    monitor.stream_monitor(silver, lake, every_seconds=None).awaitTermination()
    return monitor.current_monitor_metrics(lake)


def stream_landed_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both landed feeds to the dashboard and return layer counts and headline metrics."""
    lake = Lake.scratch(spark)
    advisories = read_input(spark, data_dir, "health_advisories")
    flow.stream_landed_to_dashboard(
        messages=stream_input(spark, data_dir, "device_feed"),
        responses=stream_input(spark, data_dir, "station_responses"),
        registry=read_input(spark, data_dir, "sensor_registry"),
        pages=read_input(spark, data_dir, "station_pages"),
        cities=read_input(spark, data_dir, "city_centroids"),
        advisories=advisories,
        lake=lake,
        every_seconds=None,
    ).awaitTermination()
    views = latest_views(lake) or refresh_dashboard(lake, advisories, count_layers=True)
    return build_health_summary(views["headline"], views["layer_counts"]).drop("origin")
