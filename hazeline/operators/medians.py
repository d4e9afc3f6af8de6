"""Exact per-key medians for groups that may be too large for a single task.

Spark's built-in `median` collects all of a key's values in one task. These functions always prune
first: they build a histogram with logarithmic bins and keep the bins containing the middle ranks.
Keys that still have too many candidates are re-binned at higher resolutions until few enough remain
to sort. For an even count, the median is the sum of the two middle values divided by two.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, date_sub, expr, lit

from hazeline.operators.cleaning import require_columns
from hazeline.operators.joins import lookup_join
from hazeline.session import materialize

# Maximum number of candidates per key to sort in a single task.
MAX_SORTED_VALUES = 100_000

# Bins per factor of e in each pass. Bins are 13% wide at first and span a few doubles at the end.
_BIN_RESOLUTIONS = (8, 10**5, 10**9, 10**13)


def exact_median(
    df: DataFrame, keys: Sequence[str], column: str, weight: str | None = None
) -> DataFrame:
    """Compute the exact `median` and `value_count` of `column` per key.

    If `df` is pre-aggregated, `weight` names the column holding each row's frequency. Such input
    is read twice without being materialized, so cache it if it is expensive to compute.
    """
    return _select_median(
        _initial_candidates(df, keys, column, weight),
        keys,
        _BIN_RESOLUTIONS,
        tallied=bool(weight),
    )


def trailing_median(
    df: DataFrame, keys: Sequence[str], column: str, days: int
) -> DataFrame:
    """Compute `median` and `value_count` per key and `report_date` over the preceding `days` days.

    Only the bin counts are replicated to every lookback window. The underlying values are joined
    back only for the windows whose median bins contain them.
    """
    daily_keys = [*keys, "report_date"]
    day_offsets = f"explode(sequence(1, {days})) AS distance"
    binned = _with_bin(_initial_candidates(df, daily_keys, column), _BIN_RESOLUTIONS[0])
    lookback_counts = _aggregate_counts(binned, daily_keys, "bin").selectExpr(
        "*", day_offsets
    )
    median_bins = _find_median_bins(
        lookback_counts.withColumn("report_date", date_add("report_date", "distance")),
        daily_keys,
    )
    source_bins = median_bins.selectExpr(
        "*", "report_date AS wanted_by", day_offsets
    ).withColumn("report_date", date_sub("report_date", "distance"))
    candidates = _filter_to_median_bins(binned, source_bins, daily_keys).withColumn(
        "report_date", col("wanted_by")
    )
    return _select_median(candidates, daily_keys, _BIN_RESOLUTIONS[1:])


def _initial_candidates(
    df: DataFrame, keys: Sequence[str], column: str, weight: str | None = None
) -> DataFrame:
    """Initialize the median candidates with `skipped` set to zero and a null `value_count`."""
    return require_columns(df, [column]).selectExpr(
        *keys,
        f"{column} AS value",
        f"{weight or '1L'} AS weight",
        "1L AS values",
        "0L AS skipped",
        "CAST(NULL AS BIGINT) AS value_count",
    )


def _select_median(
    candidates: DataFrame,
    keys: Sequence[str],
    resolutions: Sequence[int],
    tallied: bool = False,
) -> DataFrame:
    """Prune each key's candidates until few enough remain to sort, then compute the median."""
    pruned_dfs = []
    for resolution in resolutions:
        if not tallied or resolution != resolutions[0]:
            candidates = materialize(_aggregate_counts(candidates, keys, "value"))
        binned = _with_bin(candidates.withColumn("values", lit(1)), resolution)
        median_bins = materialize(_find_median_bins(binned, keys))
        can_sort = (col("values") <= MAX_SORTED_VALUES) | lit(
            resolution == resolutions[-1]
        )
        pruned_dfs.append(
            _filter_to_median_bins(binned, median_bins.filter(can_sort), keys)
        )
        if median_bins.filter(~can_sort).isEmpty():
            break
        candidates = _filter_to_median_bins(binned, median_bins.filter(~can_sort), keys)
    candidates = reduce(DataFrame.unionByName, pruned_dfs)
    middle_values = _find_median_bins(candidates.withColumn("bin", col("value")), keys)
    return middle_values.groupBy(*keys, "value_count").agg(
        expr("IF(value_count % 2 = 1, min(bin), (min(bin) + max(bin)) / 2) AS median")
    )


def _with_bin(candidates: DataFrame, resolution: int) -> DataFrame:
    """Add a logarithmic `bin` that is non-decreasing in `value` over the full range of doubles."""
    return candidates.selectExpr(
        "*", f"rint(signum(value) * log1p(abs(value)) * {resolution}) bin"
    )


def _aggregate_counts(candidates: DataFrame, keys: Sequence[str], by: str) -> DataFrame:
    grouped = candidates.groupBy(*keys, "skipped", "value_count", by)
    return grouped.agg(expr("sum(weight) AS weight"), expr("sum(values) AS values"))


def _find_median_bins(binned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the one or two bins containing each key's middle ranks.

    `values` is the number of candidates in those bins, and `skipped` is the total weight below them.
    """
    window = Window.partitionBy(*keys).orderBy("bin")
    cumulative_weight = F.sum("weight").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = _aggregate_counts(binned, keys, "bin").withColumns(
        {
            "last_rank": col("skipped") + cumulative_weight,
            "value_count": coalesce("value_count", F.sum("weight").over(full_window)),
        }
    )
    median_bins = ranked.filter(
        "value_count BETWEEN 2 * (last_rank - weight) AND 2 * last_rank"
    )
    skipped = F.min(expr("last_rank - weight")).over(full_window)
    num_candidates = F.sum("values").over(full_window).alias("values")
    return median_bins.select(
        *keys, "bin", "value_count", skipped.alias("skipped"), num_candidates
    )


def _filter_to_median_bins(
    binned: DataFrame, median_bins: DataFrame, keys: Sequence[str]
) -> DataFrame:
    candidates = binned.drop("skipped", "value_count", "values")
    return lookup_join(candidates, median_bins, [*keys, "bin"], "inner")
