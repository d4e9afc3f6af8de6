"""Ingest landed device messages into Bronze and station polls into a measurement history."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from hazeline.functions.times import parse_iso_utc
from hazeline.jobs.bronze import parse_messages_in_arrival_order
from hazeline.operators.cleaning import dedupe_by_max, require_columns
from hazeline.session import cached
from hazeline.sources.csv_files import append_csv, scan_csv
from hazeline.sources.journal import JournalSpec
from hazeline.sources.lake import BRONZE_SENSORS, Lake
from hazeline.sources.live import BY_DAY
from hazeline.sources.paths import SharedPath
from hazeline.sources.station_json import flatten_measurements
from hazeline.sources.tables import BatchKey, TableSpec
from hazeline.streaming.alerts import emit_alerts
from hazeline.streaming.runner import (
    INGEST_SECONDS,
    REFRESH_SECONDS,
    start_foreach_batch,
)

log = logging.getLogger(__name__)

_MEASUREMENT_KEY = ("location_id", "instrument_id", "recorded_at")


def _merge_polled_measurements(sightings: DataFrame) -> DataFrame:
    totals = expr(
        "struct(min(first_fetched_at) AS first, sum(times_seen) AS seen) AS totals"
    )
    latest_df = dedupe_by_max(sightings, _MEASUREMENT_KEY, "last_poll", totals)
    poll_stats = {
        "first_fetched_at": col("totals.first"),
        "times_seen": col("totals.seen"),
    }
    return latest_df.withColumns(poll_stats)


MEASUREMENT_HISTORY = JournalSpec(
    TableSpec(
        "raw",
        "station_measurements",
        {
            "location_id": "bigint",
            "instrument_id": "bigint",
            "recorded_at": "timestamp_ntz",
            "pollutant_value": "double",
            "first_fetched_at": "timestamp_ntz",
            "times_seen": "bigint",
            "last_poll": "struct<fetched_at: timestamp_ntz, response_id: bigint, entry_no: int>",
        },
        BY_DAY,
    ),
    merge=_merge_polled_measurements,
    show=lambda history: history.drop("last_poll"),
)


def stream_ingest(
    messages: DataFrame,
    registry: DataFrame,
    lake: Lake,
    load_table: bool = False,
    every_seconds: float | None = INGEST_SECONDS,
) -> StreamingQuery:
    """Append device messages to the Bronze CSV (and optionally the table) and raise alerts."""
    sink = _DualSink(lake, registry, load_table)
    sink.catch_up()
    return start_foreach_batch(
        messages, lake, "sensor_ingest", sink.write, every_seconds
    )


class _DualSink:
    """A sink that writes each batch to CSV and then to the Bronze table.

    The CSV files are the source of truth. If a table write fails, ingestion continues, and the
    missed batches are backfilled from CSV once the table recovers.
    """

    def __init__(self, lake: Lake, registry: DataFrame, load_table: bool) -> None:
        self._lake = lake
        self._registry = registry
        self._load_table = load_table
        self._csv = lake.csv_path(BRONZE_SENSORS)
        self._last_missed = SharedPath(lake.spark, lake.path("notes", "missed_batch"))
        self._total_rows = 0

    def write(self, messages: DataFrame, batch_key: BatchKey) -> None:
        """Write one batch under its key. It is read, enriched and sorted once for all sinks."""
        with cached(messages), cached(
            parse_messages_in_arrival_order(messages, self._registry)
        ) as readings:
            row_count = append_csv(
                readings.drop("message_id"), self._csv, str(batch_key)
            )["rows"]
            emit_alerts(self._lake, readings, batch_key)
            self._load(batch_key, readings)
        self._total_rows += row_count
        log.info(
            "Batch %s: %d readings, %d in this run",
            batch_key,
            row_count,
            self._total_rows,
        )

    def catch_up(self) -> None:
        """Backfill the batches that the table missed in an earlier run."""
        if last_missed := self._last_missed.read_note():
            self._load(BatchKey(*last_missed))

    def _load(self, latest_key: BatchKey, readings: DataFrame | None = None) -> None:
        """Load pending batches through `latest_key`, using `readings` for that batch if given."""
        if not self._load_table:
            return
        try:
            table = self._lake.table(BRONZE_SENSORS)
            for batch_id in range(
                table.next_batch(latest_key.stream), latest_key.number + 1
            ):
                batch_key = BatchKey(latest_key.stream, batch_id)
                has_readings = batch_key == latest_key and readings is not None
                table.append(
                    readings if has_readings else self._from_files(batch_key),
                    load_id=batch_key,
                )
        except (OSError, PySparkException, Py4JJavaError) as error:
            self._last_missed.write_note(latest_key)
            log.warning(
                "The Bronze table write failed; going on with the files: %s", error
            )

    def _from_files(self, batch_key: BatchKey) -> DataFrame:
        df = scan_csv(
            self._lake.spark,
            f"{self._csv}/{batch_key}",
            BRONZE_SENSORS.columns,
            "position",
        )
        return df.orderBy("position")


def stream_new_measurements(
    responses: DataFrame, lake: Lake, every_seconds: float | None = REFRESH_SECONDS
) -> StreamingQuery:
    """Deduplicate station measurements, keeping the most recently polled value of each."""
    measurements = flatten_measurements(responses).withColumn(
        "recorded_at", parse_iso_utc("recorded_text")
    )
    updates = require_columns(measurements, _MEASUREMENT_KEY).selectExpr(
        *_MEASUREMENT_KEY,
        "pollutant_value",
        "fetched_at AS first_fetched_at",
        "1L AS times_seen",
        "struct(fetched_at, response_id, entry_no) AS last_poll",
    )
    upsert_batch = lake.journal(MEASUREMENT_HISTORY).append
    return start_foreach_batch(
        updates, lake, "new_measurements", upsert_batch, every_seconds
    )
