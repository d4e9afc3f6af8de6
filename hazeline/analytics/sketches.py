"""Approximate aggregations using mergeable sketches, which use bounded memory per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from hazeline.analytics.daily import expand_to_grains
from hazeline.analytics.spikes import is_spike
from hazeline.functions.times import seconds_between, utc_date
from hazeline.operators.cleaning import require_columns, with_report_date
from hazeline.operators.gold import CITY_DAY_KEY, dated_city_rows
from hazeline.operators.joins import lookup_join
from hazeline.operators.selection import sensor_rows
from hazeline.operators.silver import SENSOR_KEY
from hazeline.session import materialize

# 2^14 registers: a standard error of 0.8%, so an error of 5% is six standard errors away.
_HLL_BITS = 14
_SECONDS_PER_DAY = 86_400


def approx_spike_baseline(silver: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Compute each sensor's approximate median PM2.5 and the exact spike count against it."""
    readings = require_columns(sensor_rows(silver), ["pm25"])
    approx_median = percentile_approx("pm25", 0.5, _get_percentile_accuracy(rank_error))
    # Materialize the medians: recomputing a sketch after a failure may give a different estimate.
    medians = materialize(
        readings.groupBy("sensor_id").agg(approx_median.alias("median_pm25"))
    )
    return (
        lookup_join(readings, medians, ["sensor_id"], "inner")
        .groupBy("sensor_id")
        .agg(
            count("*").alias("reading_count"),
            first("median_pm25").alias("median_pm25"),
            count_if(is_spike("median_pm25")).alias("spike_count"),
        )
    )


def approx_city_percentiles(silver: DataFrame, rank_error: float = 0.005) -> DataFrame:
    """Estimate PM2.5 p50, p95 and p98 per city and day, plus a per-city rollup (null date)."""
    quantiles = percentile_approx(
        "pm25", [0.5, 0.95, 0.98], _get_percentile_accuracy(rank_error)
    )
    return (
        dated_city_rows(require_columns(silver, ["pm25"]))
        .groupingSets([CITY_DAY_KEY, ["city"]], *CITY_DAY_KEY)
        .agg(count("*").alias("reading_count"), quantiles.alias("p"))
        .selectExpr(
            *CITY_DAY_KEY, "reading_count", "p[0] AS p50", "p[1] AS p95", "p[2] AS p98"
        )
    )


def approx_active_sensors(bronze: DataFrame) -> DataFrame:
    """Estimate distinct sensors and readings per city and day, per day and overall, in one pass.

    Coarser grains merge the city-day HyperLogLog sketches instead of rescanning the input.
    """
    keys_by_metric = {"active_sensors": ["sensor_id"], "distinct_readings": SENSOR_KEY}
    city_day_sketches = (
        with_report_date(require_columns(bronze, ["city", *SENSOR_KEY]))
        .groupBy(*CITY_DAY_KEY)
        .agg(
            count("*").alias("row_count"),
            *(
                hll_sketch_agg(xxhash64(*key), _HLL_BITS).alias(name)
                for name, key in keys_by_metric.items()
            ),
        )
    )
    return (
        expand_to_grains(city_day_sketches, "city_day", "day", "all")
        .groupBy("grain", *CITY_DAY_KEY)
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in keys_by_metric
            ),
        )
    )


def approx_ingest_lag(
    sensors: DataFrame, stations: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate percentiles of the recording-to-ingestion lag in seconds, per feed and day."""
    lag = seconds_between(col("recorded_at"), col("ingested_at")).alias("lag")
    sensor_lags, station_lags = (
        df.filter("recorded_at IS NOT NULL").select(
            lit(feed).alias("feed"), utc_date("ingested_at").alias("ingest_date"), lag
        )
        for feed, df in (("sensors", sensors), ("stations", stations))
    )
    return (
        sensor_lags.union(station_lags)
        .groupBy("feed", "ingest_date")
        .agg(
            count("*").alias("row_count"),
            count_if(col("lag") > _SECONDS_PER_DAY).alias("over_a_day"),
            percentile_approx(
                "lag", [0.5, 0.99], _get_percentile_accuracy(rank_error)
            ).alias("p"),
        )
        .selectExpr("*", "p[0] AS p50_seconds", "p[1] AS p99_seconds")
        .drop("p")
    )


def _get_percentile_accuracy(rank_error: float) -> int:
    """Return the accuracy for a quarter of `rank_error`, as merging partial sketches adds error."""
    return round(4 / rank_error)
