"""Incrementally update Silver and Gold from Bronze, including corrections and late data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from hazeline.operators.cleaning import filter_pollutants, with_audit_time
from hazeline.operators.enrich import snap_nearest_city
from hazeline.operators.gold import city_daily
from hazeline.operators.silver import (
    PARTICULATES,
    SENSOR_KEY,
    SENSOR_VALUE_COLUMNS,
    STATION_KEY,
    silver_from_deduped,
    station_particulate_totals,
    valid_sensor_readings,
)
from hazeline.session import run_concurrently
from hazeline.sources.lake import GOLD, SILVER, Lake
from hazeline.sources.live import (
    BY_DAY,
    LIVE_GOLD,
    LIVE_SENSOR_SILVER,
    LIVE_STATION_SILVER,
)
from hazeline.sources.tables import BatchKey
from hazeline.streaming.runner import (
    REFRESH_SECONDS,
    union_feeds,
    select_batch_columns,
    select_feed,
    start_foreach_batch,
)


def stream_sensor_silver(
    bronze: DataFrame,
    cities: DataFrame,
    lake: Lake,
    every_seconds: float | None = REFRESH_SECONDS,
) -> StreamingQuery:
    """Deduplicate valid sensor readings into Silver by highest id, regardless of arrival order."""

    def upsert_batch(batch_df: DataFrame, batch_key: BatchKey) -> None:
        _upsert_sensors(lake, batch_df, cities, batch_key)

    return start_foreach_batch(
        sensor_updates(bronze), lake, "sensor_silver", upsert_batch, every_seconds
    )


def stream_station_silver(
    bronze: DataFrame,
    cities: DataFrame,
    lake: Lake,
    every_seconds: float | None = REFRESH_SECONDS,
) -> StreamingQuery:
    """Maintain one wide row per station and timestamp, with running averages of its values."""

    def upsert_batch(batch_df: DataFrame, batch_key: BatchKey) -> None:
        _upsert_stations(lake, batch_df, cities, batch_key)

    return start_foreach_batch(
        station_updates(bronze), lake, "station_silver", upsert_batch, every_seconds
    )


def stream_bronze_to_gold(
    sensors: DataFrame,
    stations: DataFrame,
    cities: DataFrame,
    lake: Lake,
    every_seconds: float | None = REFRESH_SECONDS,
) -> StreamingQuery:
    """Incrementally update Silver and Gold from both Bronze feeds.

    One query reads both feeds, so Gold has a single writer and one commit per batch.
    """

    def upsert_batch(batch_df: DataFrame, batch_key: BatchKey) -> None:
        update_layers(
            lake,
            select_feed(batch_df, "sensor"),
            select_feed(batch_df, "station"),
            cities,
            batch_key,
        )

    feeds = union_feeds(
        sensor=sensor_updates(sensors), station=station_updates(stations)
    )
    return start_foreach_batch(
        feeds, lake, "bronze_to_gold", upsert_batch, every_seconds
    )


def sensor_updates(bronze: DataFrame) -> DataFrame:
    """Select the Bronze sensor rows and columns that can affect Silver."""
    return select_batch_columns(
        valid_sensor_readings(bronze), "reading_id", *SENSOR_KEY, *SENSOR_VALUE_COLUMNS
    )


def station_updates(bronze: DataFrame) -> DataFrame:
    """Select the Bronze station rows and columns that can affect Silver."""
    particulates = filter_pollutants(bronze, PARTICULATES)
    return select_batch_columns(
        particulates, *STATION_KEY, "pollutant_type", "pollutant_value"
    )


def update_layers(
    lake: Lake,
    sensors: DataFrame,
    stations: DataFrame,
    cities: DataFrame,
    batch_key: BatchKey,
) -> None:
    """Upsert `sensor_updates` and `station_updates`, and refresh Gold for the affected days.

    Whole days are recomputed because a correction may move a reading from one city to another.
    """
    sensor_timestamps, station_timestamps = run_concurrently(
        lake.spark,
        lambda: _upsert_sensors(lake, sensors, cities, batch_key).select("recorded_at"),
        lambda: _upsert_stations(lake, stations, cities, batch_key).select(
            "recorded_at"
        ),
    )
    affected_days = BY_DAY.of(sensor_timestamps.union(station_timestamps).dropna())
    report_dates = explode(lit(affected_days).cast("array<date>")).alias("report_date")
    daily_metrics = city_daily(lake.streamed_silver(affected_days)).unionByName(
        lake.spark.range(1).select(report_dates), allowMissingColumns=True
    )
    lake.journal(LIVE_GOLD).append(daily_metrics, batch_key)
    lake.serve_streamed(SILVER, GOLD)


def _upsert_sensors(
    lake: Lake, updates: DataFrame, cities: DataFrame, batch_key: BatchKey
) -> DataFrame:
    silver_df = silver_from_deduped(updates, cities, "reading_id")
    return lake.journal(LIVE_SENSOR_SILVER).append(
        with_audit_time(silver_df, "processed_at"), batch_key
    )


def _upsert_stations(
    lake: Lake, updates: DataFrame, cities: DataFrame, batch_key: BatchKey
) -> DataFrame:
    silver_df = snap_nearest_city(
        station_particulate_totals(updates).withColumn("locality", col("city")), cities
    )
    return lake.journal(LIVE_STATION_SILVER).append(
        with_audit_time(silver_df, "processed_at"), batch_key
    )
