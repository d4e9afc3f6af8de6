"""Bronze ingestion jobs for landed CSV lines, station JSON and device messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_distinct,
    expr,
    input_file_name,
    lit,
    monotonically_increasing_id,
)

from hazeline.jobs.storing import Stored, TableLoad, log_counts, store_layer
from hazeline.operators.cleaning import normalize_timestamps
from hazeline.operators.enrich import enrich_readings
from hazeline.schemas import SENSOR_READING_SCHEMA
from hazeline.session import materialize, run_concurrently
from hazeline.sources import station_json
from hazeline.sources.counting import Counts
from hazeline.sources.csv_lines import (
    broken_lines,
    parse_csv_lines,
    scan_csv_lines,
    valid_records,
)
from hazeline.sources.lake import BRONZE_SENSORS, BRONZE_STATIONS, Lake
from hazeline.sources.tables import COMPACTED, TableSpec

CSV_FEEDS = {"sensors": BRONZE_SENSORS, "stations": BRONZE_STATIONS}

MALFORMED_LINES = TableSpec(
    "raw",
    "broken_lines",
    {
        "feed": "string",
        "line_id": "string",
        "file_name": "string",
        "line_text": "string",
    },
    by_load=True,
    audit_column="ingested_at",
)


def load_csv_files(
    lake: Lake, feed: str, path: str, load_id: str | None = None
) -> Stored:
    """Append a feed's CSV files to its Bronze table and quarantine malformed lines."""
    return load_csv_lines(lake, feed, scan_csv_lines(lake.spark, path), load_id)


def load_csv_lines(
    lake: Lake, feed: str, lines: DataFrame, load_id: str | None = None
) -> Stored:
    """Append a feed's CSV lines to its Bronze table and quarantine malformed lines.

    IDs are assigned in line order, so Silver deduplication keeps the last occurrence of a reading.
    Reusing a `load_id` overwrites that load.
    """
    layer = CSV_FEEDS[feed]
    parsed = materialize(parse_csv_lines(lines, layer.columns))
    records = valid_records(parsed)
    readings = normalize_timestamps(records.orderBy("line_id").drop("line_id"))
    malformed = broken_lines(parsed).withColumns(
        {"feed": lit(feed), "line_id": col("line_id").cast("string")}
    )
    loaded = lake.table(layer).append(readings, load_id=load_id)
    quarantined = lake.table(MALFORMED_LINES).append(
        malformed, load_id=load_id and f"{feed}-{load_id}"
    )
    counts = log_counts(
        f"CSV load of {feed}",
        loaded_rows=loaded["rows"],
        broken_lines=quarantined["rows"],
    )
    return Stored(records, counts)


def parse_messages_in_arrival_order(
    messages: DataFrame, registry: DataFrame
) -> DataFrame:
    """Parse device messages into Bronze rows plus `message_id`, sorted by it for ID assignment."""
    # The secondary sort key avoids skew by spreading a message's redeliveries across tasks.
    indexed_messages = messages.withColumn("copy", monotonically_increasing_id())
    readings = enrich_readings(indexed_messages, registry).orderBy("message_id", "copy")
    return readings.select("message_id", *SENSOR_READING_SCHEMA)


def rebuild_sensor_bronze(
    lake: Lake, messages: DataFrame, registry: DataFrame
) -> Counts:
    """Overwrite the Bronze sensor table with the readings from all landed device messages."""
    counts = lake.table(BRONZE_SENSORS).replace(
        parse_messages_in_arrival_order(messages, registry)
    )
    return log_counts("Sensor ingest", bronze_sensor_rows=counts["rows"])


def ingest_stations(
    lake: Lake,
    pages: DataFrame,
    responses: DataFrame,
    *,
    export_csv: bool = True,
    table_load: TableLoad = None,
) -> Stored:
    """Flatten landed station JSON into Bronze. Stations whose request failed are skipped."""
    pages, responses = station_json.parse_and_materialize(pages, responses)
    readings = station_json.station_bronze(pages, responses)
    stored, station_count, failed_count = run_concurrently(
        lake.spark,
        lambda: store_layer(
            lake,
            BRONZE_STATIONS,
            readings,
            export_csv=export_csv,
            table_load=table_load,
        ),
        lambda: station_json.flatten_stations(pages)
        .select("location_id")
        .distinct()
        .count(),
        lambda: station_json.log_failed_responses(responses),
    )
    counts = log_counts(
        "Station ingest",
        stations_found=station_count,
        failed_responses=failed_count,
        bronze_station_rows=stored.counts["rows"],
    )
    return Stored(stored.rows, counts)


def compact_sensor_bronze(lake: Lake) -> DataFrame:
    """Compact each completed day's batches in the Bronze sensor table into fewer files.

    Returns the `describe_sensor_bronze` statistics from before compaction.
    """
    table = lake.table(BRONZE_SENSORS)
    table.finish_rewrite()
    stats_before = materialize(describe_sensor_bronze(lake))
    log_counts("Bronze compaction", **table.compact_loads())
    return stats_before


def describe_sensor_bronze(lake: Lake) -> DataFrame:
    """Return batch, row, ID and file statistics per `ingest_date` of the Bronze sensor table."""
    readings = lake.read(BRONZE_SENSORS).withColumn("file", input_file_name())
    partial_aggs = readings.groupBy(
        "load_date", "segment", "load_id", "file", "sensor_id"
    ).agg(
        expr("count(*) AS rows"),
        expr("min(reading_id) low"),
        expr("max(reading_id) high"),
    )
    return partial_aggs.groupBy(col("load_date").alias("ingest_date")).agg(
        bool_and(col("segment") == COMPACTED).alias("is_compacted"),
        count_distinct("load_id").alias("batch_count"),
        F.sum("rows").alias("row_count"),
        count_distinct("sensor_id").alias("sensor_count"),
        F.min("low").alias("first_reading_id"),
        F.max("high").alias("last_reading_id"),
        count_distinct("file").alias("files"),
    )
