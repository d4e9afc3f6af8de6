"""Live metrics for the monitoring page, updated from new Silver rows and incoming messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, mode, struct, window
from pyspark.sql.streaming import StreamingQuery

from hazeline.operators.cleaning import in_range, normalize_timestamps, require_columns
from hazeline.operators.enrich import enrich_readings
from hazeline.operators.gold import CITY_DAY_KEY, MEAN_COLUMNS, dated_city_rows
from hazeline.operators.silver import SENSOR_KEY
from hazeline.schemas import CITY_DAY_SCHEMA
from hazeline.sources.journal import BATCH_NO_SCHEMA, JournalSpec, latest_per_key
from hazeline.sources.lake import Lake
from hazeline.sources.live import BY_YEAR
from hazeline.sources.tables import BatchKey, PartitionSpec, TableSpec
from hazeline.streaming.runner import (
    INGEST_SECONDS,
    REFRESH_SECONDS,
    start_foreach_batch,
)

_WINDOW_SCHEMA = {
    "city": "string",
    "window_start": "timestamp_ntz",
    "window_end": "timestamp_ntz",
    "avg_aqi": "double",
    "max_aqi": "double",
    "reading_count": "bigint",
}
_STATUS_SCHEMA = {
    "sensor_id": "string",
    "city": "string",
    "message_id": "bigint",
    "recorded_at": "timestamp_ntz",
    "pm25": "double",
    "aqi_value": "double",
    "severity": "string",
}
_BY_START_DATE = PartitionSpec("start_date", "date", "CAST(window_start AS DATE)")

CITY_METRICS = JournalSpec(
    TableSpec(
        "analytics", "city_figures", {**CITY_DAY_SCHEMA, **BATCH_NO_SCHEMA}, BY_YEAR
    ),
    merge=latest_per_key(CITY_DAY_KEY),
)
CITY_TREND = JournalSpec(
    TableSpec(
        "analytics", "city_trend", {**_WINDOW_SCHEMA, **BATCH_NO_SCHEMA}, _BY_START_DATE
    ),
    merge=latest_per_key(["city", "window_start"]),
)
SENSOR_STATUS = JournalSpec(
    TableSpec("analytics", "sensor_status", {**_STATUS_SCHEMA, **BATCH_NO_SCHEMA}),
    merge=latest_per_key(["sensor_id"]),
)


def stream_city_daily(
    silver: DataFrame, lake: Lake, every_seconds: float | None = REFRESH_SECONDS
) -> StreamingQuery:
    """Maintain the `city_daily_live` metrics, with one state entry per city and day."""
    by_city_day = dated_city_rows(silver).groupBy(*CITY_DAY_KEY)
    daily_metrics = by_city_day.agg(
        *(avg(column).alias(alias) for alias, column in MEAN_COLUMNS.items()),
        F.max("aqi_value").alias("max_aqi"),
        F.min("aqi_value").alias("min_aqi"),
        mode("health_risk", deterministic=True).alias("dominant_risk"),
        count("aqi_value").alias("reading_count"),
    )
    upsert_batch = lake.journal(CITY_METRICS).append
    return start_foreach_batch(
        daily_metrics, lake, "city_daily", upsert_batch, every_seconds
    )


def stream_city_trend(
    silver: DataFrame, lake: Lake, every_seconds: float | None = REFRESH_SECONDS
) -> StreamingQuery:
    """Aggregate each city's AQI over six-hour windows that slide every hour."""
    window_metrics = (
        require_columns(silver, ["city", "recorded_at", "aqi_value"])
        .groupBy("city", window("recorded_at", "6 hours", "1 hour"))
        .agg(
            avg("aqi_value").alias("avg_aqi"),
            F.max("aqi_value").alias("max_aqi"),
            count("*").alias("reading_count"),
        )
        .selectExpr("*", "window.start AS window_start", "window.end AS window_end")
        .drop("window")
    )
    upsert_batch = lake.journal(CITY_TREND).append
    return start_foreach_batch(
        window_metrics, lake, "city_trend", upsert_batch, every_seconds
    )


def stream_sensor_status(
    messages: DataFrame,
    registry: DataFrame,
    lake: Lake,
    every_seconds: float | None = INGEST_SECONDS,
) -> StreamingQuery:
    """Track each sensor's latest valid reading by event time rather than arrival order."""
    valid_readings = require_columns(
        normalize_timestamps(messages.filter(in_range("pm25"))), SENSOR_KEY
    )
    reading = struct("recorded_at", "message_id", "sensor_id", "pm25")
    latest_readings = (
        valid_readings.groupBy("sensor_id")
        .agg(F.max(reading).alias("newest"))
        .select("newest.*")
    )

    def upsert_batch(batch_df: DataFrame, batch_key: BatchKey) -> None:
        lake.journal(SENSOR_STATUS).append(
            enrich_readings(batch_df, registry), batch_key
        )

    return start_foreach_batch(
        latest_readings, lake, "sensor_status", upsert_batch, every_seconds
    )
