"""Validation, deduplication and timestamp normalisation."""

import logging
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, struct, xxhash64

from hazeline.functions.sql_text import identifier, literal
from hazeline.functions.times import (
    parse_iso_utc,
    utc_date,
    utc_literal,
    utc_now,
    to_utc_ntz,
)

log = logging.getLogger(__name__)

Ranges = Mapping[str, tuple[float, float]]

# Inclusive valid ranges for a healthy sensor. The other measures are not validated.
SENSOR_RANGES: Ranges = {
    "pm25": (0, 500),
    "co2_ppm": (400, 2000),
    "humidity_pct": (0, 100),
}


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Lower-case the column names, which warehouses tend to return in upper case."""
    return df.toDF(*(name.lower() for name in df.columns))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN, which the feeds use for a missing value, with null in every column."""
    return df.replace(float("nan"), None)


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with null or NaN in any of `columns`. Unlike `dropna`, allows predicate pushdown."""
    dtypes = dict(df.dtypes)
    predicates = []
    for name in columns:
        predicates.append(f"{identifier(name)} IS NOT NULL")
        if dtypes[name] in ("double", "float"):
            predicates.append(f"NOT isnan({identifier(name)})")
    return df.filter(" AND ".join(predicates))


def require_finite(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows in which any of the numeric `columns` is null, NaN or infinite."""
    predicates = (f"abs({identifier(name)}) < {literal(math.inf)}" for name in columns)
    return df.filter(" AND ".join(predicates))


def in_range(column: str, ranges: Ranges = SENSOR_RANGES) -> Column:
    """Return whether the column is within its inclusive range. False for null and NaN."""
    low, high = ranges[column]
    value = identifier(column)
    return expr(
        f"{value} IS NOT NULL AND {value} BETWEEN {literal(low)} AND {literal(high)}"
    )


def validate_ranges(df: DataFrame, ranges: Ranges = SENSOR_RANGES) -> DataFrame:
    """Keep the rows that pass every range check."""
    for column in ranges:
        df = df.filter(in_range(column, ranges))
    return df


def filter_pollutants(df: DataFrame, pollutants: Sequence[str]) -> DataFrame:
    """Keep the station rows for the given pollutants, using an exact, case-sensitive match."""
    return df.filter(col("pollutant_type").isin(*pollutants))


def filter_positive(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose value is zero, negative or missing."""
    return require_columns(df, [column]).filter(col(column) > 0)


def dedupe_by_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    *aggregates: Column,
    hashed: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate by `keys` (null-safe), keeping the highest `order_by` row and adding `aggregates`.

    Partial aggregation reduces each key to one row per task before the shuffle, however many
    duplicates it has. Spark uses a sort aggregate, and a leading hash lets the sort compare numbers
    instead of IDs with a long common prefix. If only some keys are `hashed`, rows that share those
    keys stay adjacent and compress much better in this shuffle and the next.
    """
    value_cols = [name for name in df.columns if name not in keys]
    if isinstance(order_by, str) and order_by in value_cols:
        # Keep the column outside the struct so that Spark can prune it when it is unused.
        value_cols.remove(order_by)
        aggregates = (*aggregates, F.max(order_by).alias(order_by))
    deduped = df.groupBy(xxhash64(*(hashed or keys)).alias("_hash"), *keys).agg(
        max_by(struct(*value_cols), order_by).alias("_picked"), *aggregates
    )
    return deduped.select("*", "_picked.*").drop("_hash", "_picked")


def dedupe_keep_last(
    df: DataFrame, keys: Sequence[str], seq_col: str = "reading_id"
) -> DataFrame:
    """Deduplicate by `keys`, keeping the last row in the arrival order given by `seq_col`.

    Most efficient when the first key identifies a series, such as a sensor, and the remaining keys
    identify a position within it.
    """
    return dedupe_by_max(df, keys, seq_col, hashed=keys[:1])


def dedupe_latest_ingest(
    df: DataFrame, keys: Sequence[str], seq_col: str = "reading_id"
) -> DataFrame:
    """Deduplicate by `keys`, keeping the latest ingested row. Ties go to the highest `seq_col`."""
    return dedupe_by_max(df, keys, struct("ingested_at", seq_col))


def normalize_timestamps(df: DataFrame, column: str = "recorded_at") -> DataFrame:
    """Convert `column` to TIMESTAMP_NTZ in UTC. Unparseable strings become null; rows are kept."""
    dtype = dict(df.dtypes).get(column)
    if dtype == "string":
        return df.withColumn(column, parse_iso_utc(column))
    if dtype == "timestamp":
        return df.withColumn(column, to_utc_ntz(col(column)))
    return df


def warn_unparseable_timestamps(unparseable_count: int, total_count: int) -> None:
    """Log a warning with the number of rows that have no parseable timestamp, if any."""
    if unparseable_count:
        log.warning(
            "%d of %d rows have no readable time", unparseable_count, total_count
        )


def with_report_date(df: DataFrame) -> DataFrame:
    """Add `report_date`: the UTC date of `recorded_at`, not the city's local date."""
    return df.withColumn("report_date", utc_date())


def with_audit_time(
    df: DataFrame, name: str, as_of: datetime | None = None
) -> DataFrame:
    """Add a constant UTC audit timestamp that does not change when `df` is recomputed."""
    return df.withColumn(name, utc_literal(as_of or utc_now()))
