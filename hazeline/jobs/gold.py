"""Build and incrementally refresh the Gold layer."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count

from hazeline.functions.times import utc_literal, utc_now
from hazeline.jobs.storing import TableLoad, log_counts, store_layer
from hazeline.operators import selection
from hazeline.operators.cleaning import with_report_date
from hazeline.operators.gold import (
    CITY_DAY_KEY,
    city_daily,
    city_daily_warehouse,
    dated_city_rows,
)
from hazeline.operators.joins import lookup_join
from hazeline.schemas import CITY_DAY_SCHEMA
from hazeline.session import materialize
from hazeline.sources.counting import Counts
from hazeline.sources.lake import GOLD, SILVER, Lake
from hazeline.sources.tables import PartitionSpec, PartitionValues, TableSpec

# Checkpoint of the last incremental refresh: Silver row counts per load and date.
COVERED_LOADS = TableSpec(
    "analytics",
    "city_daily_coverage",
    {"report_date": "date", "processed_at": "timestamp_ntz", "covered_rows": "bigint"},
)

_LOAD_KEY = ["report_date", "processed_at"]
_DATE = PartitionSpec("report_date", "date", "report_date")


def run_gold(
    lake: Lake,
    *,
    from_csv: bool = False,
    silver_at: str | None = None,
    export_csv: bool = True,
    table_load: TableLoad = None,
    recent_days: float | None = None,
    as_of: datetime | None = None,
    silver_rows: int | None = None,
) -> Counts:
    """Aggregate the Silver table or CSV by city and day, and write the result to Gold.

    `silver_at` points to an input outside the lake. `recent_days` sets a lookback window from
    `as_of` (default: now), so that long-inactive stations do not add stale dates. A caller that
    has just written Silver can pass `silver_rows` to avoid recounting it for the job metrics.
    """
    silver = lake.read(SILVER, from_csv, silver_at)
    recent = selection.recent_days(silver, recent_days, as_of)
    counts = {"silver_rows": silver.count() if silver_rows is None else silver_rows}
    if recent_days is not None:
        counts["dated_rows"] = silver.filter("recorded_at IS NOT NULL").count()
        counts["recent_rows"] = recent.count()
    result = store_layer(
        lake, GOLD, city_daily(recent), export_csv=export_csv, table_load=table_load
    )
    return log_counts("Gold", **counts, gold_rows=result.counts["rows"])


def rebuild_gold(lake: Lake, silver_at: str | None = None) -> Counts:
    """Rebuild the Gold table from all of Silver using the warehouse rules."""
    gold = city_daily_warehouse(lake.read(SILVER, location=silver_at))
    return log_counts("Gold rebuild", gold_rows=lake.table(GOLD).replace(gold)["rows"])


def refresh_gold(
    lake: Lake, silver_at: str | None = None, loaded_before: datetime | None = None
) -> DataFrame:
    """Incrementally refresh Gold for dates whose Silver loads changed since the last refresh.

    Returns the city-days that received rows, with a `new_rows` count. `loaded_before` defers later
    loads to a future refresh. Loads are compared by `processed_at` and row count, which detects
    appends, upserts and backdated loads. Aggregates are recomputed from Silver rather than
    accumulated, so a refresh that fails before saving its checkpoint is safe to rerun.
    """
    silver = lake.read(SILVER, location=silver_at)
    checkpoint_table = lake.table(COVERED_LOADS)
    if "report_date" not in silver.columns:
        silver = with_report_date(silver)
    if loaded_before:
        silver = silver.filter(col("processed_at") < utc_literal(loaded_before))
    current_loads = silver.filter("report_date IS NOT NULL").groupBy(*_LOAD_KEY).count()
    processed_loads = checkpoint_table.read_to_rewrite(periods=None)
    loads = materialize(
        current_loads.join(processed_loads, _LOAD_KEY, "full").fillna(0)
    )

    # Another job may have deleted dates from Gold since they were processed.
    missing_loads = loads.join(
        lake.table(GOLD).read_to_rewrite(periods=None), "report_date", "left_anti"
    )
    changed_loads = materialize(
        loads.filter("count <> covered_rows").unionByName(missing_loads)
    )
    dates = _DATE.of(changed_loads)
    affected_rows = silver.filter(_DATE.among(dates, silver))
    new_rows = lookup_join(
        affected_rows, loads.filter("count > covered_rows"), _LOAD_KEY, "left_semi"
    )
    new_row_counts = (
        dated_city_rows(new_rows)
        .groupBy(*CITY_DAY_KEY)
        .agg(count("*").alias("new_rows"))
    )
    if dates:
        _replace_dates(
            lake, city_daily(affected_rows), dates, GOLD.period.of(changed_loads)
        )
        new_checkpoint = loads.filter("count > 0").selectExpr(
            *_LOAD_KEY, "count AS covered_rows"
        )
        checkpoint_table.rewrite(new_checkpoint, periods=None)
    log_counts("Gold refresh", dates=len(dates))
    return materialize(new_row_counts)


def _replace_dates(
    lake: Lake, aggregates: DataFrame, dates: PartitionValues, years: PartitionValues
) -> None:
    """Overwrite `dates` in Gold with `aggregates`. Unchanged rows keep their ID and `created_at`."""
    gold = lake.table(GOLD)
    existing = gold.read_to_rewrite(years)
    date_filter = _DATE.among(dates, existing)
    previous = existing.filter(date_filter).dropDuplicates(list(CITY_DAY_SCHEMA))
    refreshed = lookup_join(aggregates, previous, list(CITY_DAY_SCHEMA)).withColumn(
        "created_at", coalesce("created_at", utc_literal(utc_now()))
    )
    gold.rewrite(existing.filter(~date_filter).unionByName(refreshed), years)
