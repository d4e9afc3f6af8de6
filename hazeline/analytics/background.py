"""Estimate each sensor's background PM2.5 by iteratively removing spikes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, first, floor, lit, transform

from hazeline.analytics.spikes import is_spike, spike_sql
from hazeline.operators.cleaning import in_range
from hazeline.operators.selection import sensor_rows
from hazeline.session import IterationCheckpoint, materialize

# Maximum number of distinct values per sensor to collect into a single row.
MAX_GATHERED_VALUES = 100_000


def spike_free_baseline(silver: DataFrame) -> DataFrame:
    """Remove values of at least twice the median and recompute the median until convergence.

    Returns the final median (`baseline_pm25`), the mean and count of the remaining values, the
    count removed and the number of iterations that removed any (`rounds`).

    Each sensor's distinct values are ranked once. The retained values are always a prefix of that
    order, so an iteration only counts them and looks up the middle ranks, without shuffling them.
    Sensors with too many values to collect into one row are processed across partitions.
    """
    readings = sensor_rows(silver).filter(in_range("pm25"))
    value_counts = materialize(
        readings.groupBy("sensor_id", "pm25").agg(expr("count(*) rows"))
    )
    cardinalities = value_counts.groupBy("sensor_id").count()
    large_sensors = materialize(
        cardinalities.filter(col("count") > MAX_GATHERED_VALUES).select("sensor_id")
    )
    if large_sensors.isEmpty():
        return _compute_baseline_from_arrays(value_counts)
    array_baselines = _compute_baseline_from_arrays(
        _join_large_sensors(value_counts, large_sensors, "left_anti")
    )
    return array_baselines.unionByName(
        _compute_baseline_distributed(
            _join_large_sensors(value_counts, large_sensors, "left_semi")
        )
    )


def _compute_baseline_from_arrays(value_counts: DataFrame) -> DataFrame:
    """Fold over each sensor's values in descending order; the first non-spike ends an iteration."""

    def build_state_sql(top_sql: str, rounds_sql: str) -> str:
        lower, upper = (
            f"steps[size(filter(ranks, rank -> 2 * rank {op} {top_sql}.last_rank))].pm25"
            for op in ("<", "<=")
        )
        return f"struct(({lower} + {upper}) / 2 AS median, {top_sql} AS top, {rounds_sql} AS rounds)"

    max_is_spike = spike_sql("last.median", value="last.top.pm25")
    value_is_spike = spike_sql("last.median", value="step.pm25")
    fold_sql = (
        f"aggregate(reverse(steps), {build_state_sql('element_at(steps, -1)', '0')}, (last, step) -> "
        f"IF({max_is_spike} AND NOT {value_is_spike}, {build_state_sql('step', 'last.rounds + 1')}, last))"
    )
    kept_sql = "filter(steps, step -> step.pm25 <= final.top.pm25)"
    kept_sum_sql = (
        f"aggregate({kept_sql}, 0D, (total, step) -> total + step.pm25 * step.rows)"
    )
    return (
        value_counts.withColumn("last_rank", _cumulative_row_count("sensor_id"))
        .groupBy("sensor_id")
        .agg(expr("sort_array(collect_list(struct(pm25, rows, last_rank))) AS steps"))
        .withColumn("ranks", transform("steps", lambda step: step.last_rank))
        .withColumn("final", expr(fold_sql))
        .selectExpr(
            "sensor_id",
            "final.median AS baseline_pm25",
            f"{kept_sum_sql} / final.top.last_rank AS background_mean",
            "final.top.last_rank AS kept_rows",
            "element_at(ranks, -1) - final.top.last_rank AS spike_rows",
            "final.rounds",
        )
    )


def _compute_baseline_distributed(value_counts: DataFrame) -> DataFrame:
    """Scan the materialized values on each iteration, so no task holds all of a sensor's values."""
    ranked = materialize(_add_cumulative_rank(value_counts))
    checkpoint = IterationCheckpoint()
    has_spikes = is_spike("baseline_pm25", value="highest_kept")
    baselines = checkpoint.store(
        _compute_trimmed_medians(ranked, kept=ranked.withColumn("rounds", lit(0)))
    )
    while not baselines.filter(has_spikes).isEmpty():
        unconverged = _join_large_sensors(ranked, baselines.filter(has_spikes))
        kept = unconverged.filter(~is_spike("baseline_pm25")).withColumn(
            "rounds", col("rounds") + 1
        )
        baselines = checkpoint.store(
            baselines.filter(~has_spikes).unionByName(
                _compute_trimmed_medians(ranked, kept)
            )
        )

    kept_filter = "FILTER (WHERE pm25 <= highest_kept)"
    return (
        _join_large_sensors(ranked, baselines)
        .groupBy("sensor_id")
        .agg(
            first("baseline_pm25").alias("baseline_pm25"),
            expr(
                f"sum(pm25 * rows) {kept_filter} / sum(rows) {kept_filter} AS background_mean"
            ),
            expr(f"sum(rows) {kept_filter} AS kept_rows"),
            expr(f"sum(rows) - sum(rows) {kept_filter} AS spike_rows"),
            first("rounds").alias("rounds"),
        )
    )


def _join_large_sensors(
    values: DataFrame, sensors: DataFrame, how: str = "inner"
) -> DataFrame:
    """Broadcast join `sensors`, which has at most one row per `MAX_GATHERED_VALUES` values."""
    return values.join(broadcast(sensors), "sensor_id", how)


def _cumulative_row_count(*keys: str) -> Column:
    window = Window.partitionBy(*keys).orderBy("pm25")
    return F.sum("rows").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _compute_trimmed_medians(ranked: DataFrame, kept: DataFrame) -> DataFrame:
    """Return the maximum and median of the retained values for each sensor in `kept`."""
    sensor_stats = kept.groupBy("sensor_id", "rounds").agg(
        F.max("pm25").alias("highest_kept"), F.max("last_rank").alias("kept_rows")
    )
    return (
        _join_large_sensors(ranked, sensor_stats)
        .filter("kept_rows BETWEEN 2 * (last_rank - rows) AND 2 * last_rank")
        .groupBy("sensor_id", "rounds", "highest_kept")
        .agg(expr("(min(pm25) + max(pm25)) / 2 AS baseline_pm25"))
    )


def _add_cumulative_rank(value_counts: DataFrame) -> DataFrame:
    """Add `last_rank`, the cumulative sum of `rows` by value, computed per bin plus a bin offset."""
    binned = value_counts.withColumn("bin", floor(col("pm25") * 100))
    rows_below = F.sum("rows").over(
        Window.partitionBy("sensor_id").orderBy("bin")
    ) - col("rows")
    bin_offsets = (
        binned.groupBy("sensor_id", "bin")
        .agg(F.sum("rows").alias("rows"))
        .select("sensor_id", "bin", rows_below.alias("rows_below"))
    )
    rank_in_bin = _cumulative_row_count("bin", "sensor_id")
    return binned.join(bin_offsets, ["bin", "sensor_id"]).select(
        *value_counts.columns, (col("rows_below") + rank_in_bin).alias("last_rank")
    )
