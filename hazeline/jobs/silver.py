"""Build and maintain the Silver layer."""

from contextlib import nullcontext
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull

from hazeline.analytics.monitoring import source_count_aggregates
from hazeline.jobs.storing import TableLoad, log_counts, store_layer
from hazeline.operators.cleaning import (
    nan_to_null,
    warn_unparseable_timestamps,
    with_audit_time,
)
from hazeline.operators.index import Lookup
from hazeline.operators.joins import lookup_join
from hazeline.operators.selection import is_sensor_row
from hazeline.operators.silver import (
    SENSOR_KEY,
    build_silver,
    dedupe_reloaded_rows,
    sensor_rejects,
    sensor_silver,
)
from hazeline.session import halve_advisory_partition_size, materialize
from hazeline.sources.counting import Counts
from hazeline.sources.lake import BRONZE_SENSORS, BRONZE_STATIONS, BY_DAY, SILVER, Lake
from hazeline.sources.tables import TableSpec

QUARANTINE = TableSpec(
    "raw",
    "sensor_rejects",
    {**BRONZE_SENSORS.stored_columns, "reason": "string", "kept_reading_id": "bigint"},
)
DEDUPLICATED_SILVER = TableSpec(
    "clean",
    "readings_deduplicated",
    {**SILVER.stored_columns, "copies": "bigint"},
    BY_DAY,
)


def run_silver(
    lake: Lake,
    cities: DataFrame,
    *,
    from_csv: bool = False,
    sensors_at: str | None = None,
    stations_at: str | None = None,
    export_csv: bool = True,
    table_load: TableLoad = None,
    lookup: Lookup = "closed",
    as_of: datetime | None = None,
) -> Counts:
    """Read both Bronze layers from tables or CSV files, clean them and write them to Silver.

    `sensors_at` and `stations_at` point to inputs outside the lake.
    """
    sensors = lake.read(BRONZE_SENSORS, from_csv, sensors_at)
    stations = lake.read(BRONZE_STATIONS, from_csv, stations_at)
    # With a CSV export, the table is loaded from a scratch copy, which loses the day partitioning.
    partition_by_day = table_load == "replace" and not export_csv
    silver = build_silver(sensors, stations, cities, as_of, lookup, partition_by_day)
    # Rows roughly double in width between repartitioning and the writer's sort.
    with (
        halve_advisory_partition_size(lake.spark) if partition_by_day else nullcontext()
    ):
        return store_silver(
            lake,
            silver,
            export_csv=export_csv,
            table_load=table_load,
            gathered=partition_by_day,
        )


def store_silver(
    lake: Lake,
    silver: DataFrame,
    *,
    export_csv: bool = True,
    table_load: TableLoad = None,
    gathered: bool = False,
) -> Counts:
    """Write audit-stamped Silver rows and report per-source, total and null-timestamp counts."""
    metrics = [
        *source_count_aggregates(),
        expr("count_if(recorded_at IS NULL) AS timeless_rows"),
    ]
    _, counts = store_layer(
        lake,
        SILVER,
        silver,
        metrics,
        export_csv=export_csv,
        table_load=table_load,
        gathered=gathered,
    )
    warn_unparseable_timestamps(counts["timeless_rows"], counts["rows"])
    return log_counts("Silver", silver_rows=counts.pop("rows"), **counts)


def upsert_sensor_readings(
    lake: Lake, bronze: DataFrame, cities: DataFrame, as_of: datetime | None = None
) -> Counts:
    """Clean new sensor readings and upsert them into Silver, rewriting only the affected days.

    Each reading replaces all existing rows with the same sensor and timestamp, and inherits their
    lowest ID. Rerunning with the same readings, even after a failure, changes only `processed_at`.
    """
    table = lake.table(SILVER)
    incoming = materialize(
        with_audit_time(sensor_silver(bronze, cities), "processed_at", as_of)
    )
    affected_days = table.periods_of(incoming)
    existing = table.read_to_rewrite(affected_days)
    sensor_rows = existing.filter(is_sensor_row())
    other_rows = existing.filter(~is_sensor_row().eqNullSafe(True))
    existing_ids = sensor_rows.groupBy(*SENSOR_KEY).agg(
        F.min("clean_id").alias("clean_id")
    )
    upserts = lookup_join(incoming, existing_ids, SENSOR_KEY).withColumn(
        "is_new", isnull("clean_id")
    )
    unmatched = lookup_join(
        sensor_rows, incoming.select(*SENSOR_KEY), SENSOR_KEY, "left_anti"
    )
    counts = table.rewrite(
        other_rows.union(unmatched).unionByName(upserts, allowMissingColumns=True),
        affected_days,
        [expr("count_if(is_new) AS inserted"), expr("count_if(NOT is_new) AS updated")],
    )
    return log_counts(
        "Silver upsert", inserted=counts["inserted"], updated=counts["updated"]
    )


def copy_into_silver(lake: Lake, silver: DataFrame) -> Counts:
    """Overwrite the Silver table with `silver`, preserving its IDs and processing timestamps."""
    return lake.table(SILVER).replace(
        nan_to_null(silver.select(*SILVER.stored_columns))
    )


def remove_reloaded_copies(lake: Lake, silver: DataFrame) -> Counts:
    """Remove duplicates caused by repeated Silver loads and write the result to a separate table."""
    deduplicated_count = lake.table(DEDUPLICATED_SILVER).replace(
        dedupe_reloaded_rows(silver)
    )["rows"]
    return log_counts(
        "Silver cleanup",
        kept_rows=deduplicated_count,
        removed_rows=silver.count() - deduplicated_count,
    )


def quarantine_rejects(lake: Lake, bronze: DataFrame) -> Counts:
    """Quarantine the sensor readings excluded from Silver and report counts by rejection reason."""
    table = lake.table(QUARANTINE)
    table.replace(sensor_rejects(bronze.select(*BRONZE_SENSORS.stored_columns)))
    counts_by_reason = table.read().groupBy("reason").count().collect()
    return log_counts("Sensor rejects", **dict(sorted(counts_by_reason)))
