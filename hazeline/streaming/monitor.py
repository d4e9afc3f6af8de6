"""Incrementally maintain exact summary metrics and spike counts over all of Silver.

New rows shift a sensor's median, which can change its earlier spike flags. The monitor therefore
stores value counts per sensor and re-aggregates only the sensors present in each batch.
"""

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, isnotnull, try_divide, when
from pyspark.sql.streaming import StreamingQuery

from hazeline.analytics.spikes import flag_spikes, is_spike, sensor_medians
from hazeline.functions.numbers import percent
from hazeline.functions.times import span
from hazeline.operators.cleaning import nan_to_null
from hazeline.operators.joins import lookup_join
from hazeline.operators.selection import (
    is_sensor_row,
    latest_timestamp,
    select_cities,
    trailing_window,
)
from hazeline.session import cached, materialize
from hazeline.sources.journal import BATCH_NO_SCHEMA, JournalSpec, latest_per_key
from hazeline.sources.lake import Lake
from hazeline.sources.live import BY_DAY
from hazeline.sources.tables import BatchKey, PartitionSpec, TableSpec
from hazeline.streaming.runner import REFRESH_SECONDS, start_foreach_batch

_VALUE_SCHEMA = {"sensor_id": "string", "pm25": "double"}
_SUMS_SCHEMA = {
    "readings": "bigint",
    "critical": "bigint",
    "pm25_sum": "double",
    "pm25_count": "bigint",
}
_TOTALS_SCHEMA = {**_SUMS_SCHEMA, "recorded_at": "timestamp_ntz"}
_BY_SENSOR_BUCKET = PartitionSpec("sensor_bucket", "int", "pmod(hash(sensor_id), 64)")


def _total_aggregates() -> list[Column]:
    return [
        *(F.sum(name).alias(name) for name in _SUMS_SCHEMA),
        F.max("recorded_at").alias("recorded_at"),
    ]


MONITOR_METRICS = TableSpec(
    "analytics",
    "monitor_figures",
    {
        "total_readings": "bigint",
        "avg_pm25": "double",
        "critical_pct": "double",
        "spike_rows": "bigint",
        "newest_at": "timestamp_ntz",
        "spikes_last_hour": "bigint",
    },
)
# Non-sensor rows are aggregated into a single group with a null id, value and timestamp.
VALUE_COUNTS = JournalSpec(
    TableSpec(
        "analytics",
        "monitor_values",
        {**_VALUE_SCHEMA, **_TOTALS_SCHEMA},
        _BY_SENSOR_BUCKET,
    ),
    merge=lambda df: df.groupBy(*_VALUE_SCHEMA).agg(*_total_aggregates()),
)
SENSOR_SUMMARIES = JournalSpec(
    TableSpec(
        "analytics",
        "monitor_sensors",
        {
            "sensor_id": "string",
            "median": "double",
            "spike_rows": "bigint",
            **_TOTALS_SCHEMA,
            **BATCH_NO_SCHEMA,
        },
    ),
    merge=latest_per_key(["sensor_id"]),
)
# The max event time never decreases, so only a batch's last hour can be in the overall last hour.
RECENT_VALUES = JournalSpec(
    TableSpec(
        "analytics",
        "monitor_recent",
        {**_VALUE_SCHEMA, "recorded_at": "timestamp_ntz", "readings": "bigint"},
        BY_DAY,
    ),
    merge=lambda df: df.groupBy(*_VALUE_SCHEMA, "recorded_at").agg(
        expr("sum(readings) readings")
    ),
)


def stream_monitor(
    silver: DataFrame, lake: Lake, every_seconds: float | None = REFRESH_SECONDS
) -> StreamingQuery:
    """Publish summary metrics and spike counts over all Silver rows processed so far."""
    has_sensor = is_sensor_row() & isnotnull("sensor_id")
    metric_inputs = nan_to_null(select_cities(silver)).select(
        *(
            when(has_sensor, col(name)).alias(name)
            for name in (*_VALUE_SCHEMA, "recorded_at")
        ),
        expr("1L AS readings"),
        expr("BIGINT(health_risk <=> 'CRITICAL') AS critical"),
        col("pm25").alias("pm25_sum"),
        col("pm25").isNotNull().cast("bigint").alias("pm25_count"),
    )
    counts_journal = lake.journal(VALUE_COUNTS)

    def process_batch(batch_df: DataFrame, batch_key: BatchKey) -> None:
        with cached(batch_df):
            counts_journal.append(batch_df, batch_key)
            lake.journal(RECENT_VALUES).append(
                trailing_window(batch_df, hours=1), batch_key
            )
            affected_sensors = materialize(batch_df.select("sensor_id").distinct())
        value_counts = counts_journal.read(
            _BY_SENSOR_BUCKET.of(affected_sensors), keys=affected_sensors
        )
        # Persist to disk because the value counts scale with sensor history, not batch size.
        with cached(value_counts, StorageLevel.DISK_ONLY):
            lake.journal(SENSOR_SUMMARIES).append(
                _summarize_sensors(value_counts), batch_key
            )
        lake.table(MONITOR_METRICS).rewrite(_compute_fleet_metrics(lake), periods=None)

    return start_foreach_batch(
        metric_inputs, lake, "monitor", process_batch, every_seconds
    )


def current_monitor_metrics(lake: Lake) -> DataFrame:
    """Return the latest `stream_monitor` row, or metrics for an empty Silver if none exists yet."""
    published_df = lake.table(MONITOR_METRICS).read()
    return _compute_fleet_metrics(lake) if published_df.isEmpty() else published_df


def _summarize_sensors(value_counts: DataFrame) -> DataFrame:
    # Materializing gives Spark the medians' size, so the join shuffles only if they are large.
    medians = materialize(sensor_medians(value_counts, weight="readings"))
    by_sensor = flag_spikes(value_counts, medians).groupBy("sensor_id")
    spike_count = expr("sum(IF(is_anomaly, readings, 0)) AS spike_rows")
    return by_sensor.agg(
        F.max("median_pm25").alias("median"), spike_count, *_total_aggregates()
    )


def _compute_fleet_metrics(lake: Lake) -> DataFrame:
    summaries = lake.journal(SENSOR_SUMMARIES).read()
    fleet_totals = materialize(
        summaries.agg(F.sum("spike_rows").alias("spike_rows"), *_total_aggregates())
    )
    window_bounds = explode(array("recorded_at", col("recorded_at") - span(hours=1)))
    days = BY_DAY.of(fleet_totals.select(window_bounds.alias("recorded_at")))
    recent_df = lake.journal(RECENT_VALUES).read(days)
    last_hour_df = recent_df.filter(
        col("recorded_at") >= latest_timestamp(fleet_totals) - span(hours=1)
    )
    with_medians_df = lookup_join(
        last_hour_df, summaries.select("sensor_id", "median"), ["sensor_id"]
    )
    spike_count_df = with_medians_df.filter(is_spike("median")).agg(F.sum("readings"))
    return fleet_totals.select(
        col("readings").alias("total_readings"),
        try_divide("pm25_sum", "pm25_count").alias("avg_pm25"),
        percent("critical", "readings").alias("critical_pct"),
        "spike_rows",
        col("recorded_at").alias("newest_at"),
        spike_count_df.scalar().alias("spikes_last_hour"),
    ).fillna(0, ["total_readings", "spike_rows", "spikes_last_hour"])
