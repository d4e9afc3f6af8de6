"""Raise alerts for dangerous readings and sessionize them into episodes."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from hazeline.functions.aqi import ALERT_SEVERITIES
from hazeline.functions.times import hour_number, span
from hazeline.operators.cleaning import nan_to_null, require_columns
from hazeline.operators.enrich import enrich_readings
from hazeline.operators.runs import merge_intervals
from hazeline.operators.selection import severity_alerts
from hazeline.operators.silver import SENSOR_KEY
from hazeline.schemas import ALERT_SCHEMA
from hazeline.sources.journal import JournalSpec
from hazeline.sources.lake import Lake
from hazeline.sources.tables import BatchKey, TableSpec
from hazeline.streaming.runner import (
    INGEST_SECONDS,
    REFRESH_SECONDS,
    select_batch_columns,
    start_foreach_batch,
)

log = logging.getLogger(__name__)

# Session gap: an alert this long after the previous one starts a new episode.
EPISODE_GAP_MINUTES = 90


def _merge_episodes(intervals: DataFrame) -> DataFrame:
    return merge_intervals(
        intervals,
        "sensor_id",
        span(minutes=EPISODE_GAP_MINUTES),
        F.sum("alert_count").alias("alert_count"),
        F.max("peak_aqi").alias("peak_aqi"),
    )


ALERTS = TableSpec(
    "analytics", "alerts", {"message_id": "bigint", **ALERT_SCHEMA}, by_load=True
)
ALERT_EPISODES = JournalSpec(
    TableSpec(
        "analytics",
        "alert_episodes",
        {
            "sensor_id": "string",
            "started_at": "timestamp_ntz",
            "ended_at": "timestamp_ntz",
            "alert_count": "bigint",
            "peak_aqi": "double",
        },
    ),
    merge=_merge_episodes,
)


def emit_alerts(lake: Lake, readings: DataFrame, batch_key: BatchKey) -> None:
    """Append alerts for a batch of enriched messages. Replaying a batch is idempotent."""
    alerts = severity_alerts(readings, "message_id")
    if alert_count := lake.table(ALERTS).append(alerts, load_id=batch_key)["rows"]:
        log.warning("Batch %s raised %d alerts", batch_key, alert_count)


def stream_alerts(
    messages: DataFrame,
    registry: DataFrame,
    lake: Lake,
    every_seconds: float | None = INGEST_SECONDS,
) -> StreamingQuery:
    """Raise an alert for every dangerous reading, for lakes that do not run `stream_ingest`."""

    def process_batch(batch_df: DataFrame, batch_key: BatchKey) -> None:
        emit_alerts(lake, enrich_readings(batch_df, registry), batch_key)

    readings = messages.select("message_id", "sensor_id", "pm25")
    return start_foreach_batch(readings, lake, "alerts", process_batch, every_seconds)


def stream_alert_episodes(
    bronze: DataFrame, lake: Lake, every_seconds: float | None = REFRESH_SECONDS
) -> StreamingQuery:
    """Sessionize each sensor's alerts into episodes. A late alert may extend one or merge two."""

    def process_batch(batch_df: DataFrame, batch_key: BatchKey) -> None:
        # The session gap exceeds an hour, so alerts in the same clock hour share an episode.
        hourly_intervals = batch_df.groupBy("sensor_id", hour_number()).agg(
            F.min("recorded_at").alias("started_at"),
            F.max("recorded_at").alias("ended_at"),
            count("*").alias("alert_count"),
            F.max("aqi_value").alias("peak_aqi"),
        )
        lake.journal(ALERT_EPISODES).append(hourly_intervals, batch_key)

    severe_readings = require_columns(bronze, SENSOR_KEY).filter(
        col("severity").isin(*ALERT_SEVERITIES)
    )
    alerts = nan_to_null(
        select_batch_columns(severe_readings, *SENSOR_KEY, "aqi_value")
    )
    return start_foreach_batch(
        alerts, lake, "alert_episodes", process_batch, every_seconds
    )
