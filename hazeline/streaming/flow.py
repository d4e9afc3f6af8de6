"""End-to-end streaming from the landing zone to the dashboard, and compaction of stream output."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hazeline.jobs.bronze import parse_messages_in_arrival_order
from hazeline.jobs.dashboard import refresh_dashboard
from hazeline.jobs.storing import log_counts
from hazeline.operators.cleaning import normalize_timestamps
from hazeline.session import cached, materialize, run_concurrently
from hazeline.sources import live
from hazeline.sources.counting import Counts
from hazeline.sources.lake import BRONZE_SENSORS, BRONZE_STATIONS, LAYERS, Lake
from hazeline.sources.station_json import parse_pages, station_bronze
from hazeline.sources.tables import BatchKey
from hazeline.streaming import alerts, boards, ingest, monitor
from hazeline.streaming.layers import sensor_updates, update_layers
from hazeline.streaming.runner import (
    REFRESH_SECONDS,
    union_feeds,
    select_feed,
    start_foreach_batch,
)

JOURNALS = (
    live.LIVE_SENSOR_SILVER,
    live.LIVE_STATION_SILVER,
    live.LIVE_GOLD,
    ingest.MEASUREMENT_HISTORY,
    alerts.ALERT_EPISODES,
    boards.CITY_METRICS,
    boards.CITY_TREND,
    boards.SENSOR_STATUS,
    monitor.VALUE_COUNTS,
    monitor.SENSOR_SUMMARIES,
    monitor.RECENT_VALUES,
)


def stream_landed_to_dashboard(
    messages: DataFrame,
    responses: DataFrame,
    registry: DataFrame,
    pages: DataFrame,
    cities: DataFrame,
    advisories: DataFrame,
    lake: Lake,
    every_seconds: float | None = REFRESH_SECONDS,
) -> StreamingQuery:
    """Stream device messages and station responses through the lake's layers to the dashboard.

    Sensor readings are deduplicated by highest `message_id`, regardless of arrival order.
    Every step is idempotent, so a batch that fails between layers can safely be replayed.
    """
    tables = {name: lake.table(spec) for name, spec in LAYERS.items()}
    stations = materialize(parse_pages(pages))

    def process_batch(batch_df: DataFrame, batch_key: BatchKey) -> None:
        sensor_readings = parse_messages_in_arrival_order(
            select_feed(batch_df, "message"), registry
        )
        station_readings = normalize_timestamps(
            station_bronze(stations, select_feed(batch_df, "response"))
        )
        with cached(batch_df), cached(sensor_readings), cached(station_readings):
            # Populate the cache first so the concurrent writers don't both scan the input.
            batch_df.count()
            run_concurrently(
                lake.spark,
                lambda: tables["bronze_sensors"].append(
                    sensor_readings, load_id=batch_key
                ),
                lambda: tables["bronze_stations"].append(
                    station_readings, load_id=batch_key
                ),
            )
            updates = sensor_updates(
                sensor_readings.withColumnRenamed("message_id", "reading_id")
            )
            update_layers(lake, updates, station_readings, cities, batch_key)
        refresh_dashboard(lake, advisories, count_layers=True)

    feeds = union_feeds(message=messages, response=responses)
    return start_foreach_batch(
        feeds, lake, "landed_to_dashboard", process_batch, every_seconds
    )


def compact_lake(lake: Lake) -> Counts:
    """Compact the small files written by streams, without losing or duplicating rows.

    Bronze and alert tables skip their latest load date; journals are compacted in full.
    """
    by_load_specs = (BRONZE_SENSORS, BRONZE_STATIONS, alerts.ALERTS)
    day_counts = [
        lake.table(spec).compact_loads()["days"]
        for spec in by_load_specs
        if lake.has(spec)
    ]
    batch_counts = [lake.journal(spec).compact() for spec in JOURNALS]
    return log_counts(
        "Compaction", days=sum(day_counts), journal_batches=sum(batch_counts)
    )
