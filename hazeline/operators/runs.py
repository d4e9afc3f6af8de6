"""Gaps-and-islands operators for finding runs and merging intervals in long per-key histories."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr, lag, lead, lit, when

from hazeline.functions.times import time_slice


def find_constant_runs(
    df: DataFrame, key: str, value: str, min_length: int
) -> DataFrame:
    """Find maximal runs of at least `min_length` rows with the same `value`, in time order.

    `df` must have one row per key and `recorded_at`. Runs are first found within short time slices.
    Only the first and last run of each slice are then considered for merging across slices.
    """
    slice_window = Window.partitionBy(key, "slice").orderBy("started_at")
    single_row_runs = df.select(
        key,
        value,
        time_slice().alias("slice"),
        col("recorded_at").alias("started_at"),
        col("recorded_at").alias("ended_at"),
        lit(1).alias("reading_count"),
    ).withColumns(
        {
            "opens_slice": lag("started_at").over(slice_window).isNull(),
            "closes_slice": lead("started_at").over(slice_window).isNull(),
        }
    )
    slice_runs = _merge_adjacent_runs(single_row_runs, [key, "slice"], value, lit(True))

    is_boundary = expr("opens_slice OR closes_slice")
    candidates = slice_runs.filter(is_boundary | (col("reading_count") >= min_length))
    regrouped = candidates.withColumn("slice", when(~is_boundary, col("slice")))
    runs = _merge_adjacent_runs(regrouped, [key, "slice"], value, col("opens_slice"))
    return runs.filter(col("reading_count") >= min_length).select(
        key, "started_at", "ended_at", value, "reading_count"
    )


def merge_intervals(
    df: DataFrame, key: str, gap: Column, *aggregates: Column
) -> DataFrame:
    """Merge each key's intervals (`started_at` to `ended_at`) that are less than `gap` apart.

    Pre-aggregate events to one interval per hour, so the time range bounds each task's sort size.
    """
    window = Window.partitionBy(key).orderBy("started_at")
    previous_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumn("opens", col("started_at") >= previous_max_end + gap)
        .withColumn("run", count_if("opens").over(window))
        .groupBy(key, "run")
        .agg(*_interval_bounds(), *aggregates)
        .drop("run")
    )


def _interval_bounds() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]


def _merge_adjacent_runs(
    runs: DataFrame, keys: Sequence[str], value: str, is_adjacent: Column
) -> DataFrame:
    """Merge each run into the previous one when `is_adjacent` is true and their values match."""
    window = Window.partitionBy(*keys).orderBy("started_at")
    continues_run = is_adjacent & lag(value).over(window).eqNullSafe(col(value))
    return (
        runs.withColumn("opens", ~continues_run)
        .withColumn("run", count_if("opens").over(window))
        .groupBy(*keys, "run", value)
        .agg(
            *_interval_bounds(),
            F.sum("reading_count").alias("reading_count"),
            bool_or("opens_slice").alias("opens_slice"),
            bool_or("closes_slice").alias("closes_slice"),
        )
        .drop("run")
    )
