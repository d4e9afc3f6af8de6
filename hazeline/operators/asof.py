"""An as-of join that avoids both a range join and sorting all rows of a key in one task."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, last, struct

from hazeline.functions.times import TIME_SLICE, span, time_slice
from hazeline.operators.cleaning import require_columns
from hazeline.operators.joins import lookup_join


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    value_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Join each `left` row to the latest `right` row for its key that is at most `tolerance` older.

    Both sides must have `recorded_at`, and `right` must be unique per key and timestamp. Adds
    `value_col` and `matched_at`, which are null if nothing matches or a key or timestamp is null.

    The right rows and the distinct left timestamps form a timeline, partitioned into short time
    slices that are scanned independently. The last right row of each slice is carried forward to
    the later slices within the tolerance.
    """
    join_keys = [*keys, "recorded_at"]
    point = struct(col("recorded_at").alias("matched_at"), value_col)
    right_points = require_columns(right, join_keys).select(
        *join_keys, time_slice().alias("slice"), point.alias("point")
    )
    tolerance_slices = max(1, math.ceil(tolerance / TIME_SLICE))
    carried_forward = (
        right_points.groupBy(*keys, "slice")
        .agg(F.max("point").alias("point"))
        .withColumn(
            "slice", expr(f"explode(sequence(slice + 1, slice + {tolerance_slices}))")
        )
        .withColumn("recorded_at", col("point.matched_at"))
    )
    left_timestamps = require_columns(left, join_keys).select(*join_keys).distinct()
    timeline = right_points.unionByName(carried_forward).unionByName(
        left_timestamps.withColumn("slice", time_slice()), allowMissingColumns=True
    )
    # Use the default range frame so that a right row with an equal timestamp also matches.
    slice_window = Window.partitionBy("slice", *keys).orderBy("recorded_at")
    expires_at = col("matched_at") + span(seconds=tolerance.total_seconds())
    matches = (
        timeline.withColumn(
            "latest", last("point", ignorenulls=True).over(slice_window)
        )
        .filter("point IS NULL")
        .select(*join_keys, "latest.*")
        .filter(col("recorded_at") <= expires_at)
    )
    return lookup_join(left, matches, join_keys)
