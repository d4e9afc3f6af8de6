"""Spike detection: flag readings whose PM2.5 reaches a given multiple of the sensor's baseline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr

from hazeline.operators.cleaning import nan_to_null, require_columns, with_report_date
from hazeline.operators.joins import lookup_join
from hazeline.operators.medians import exact_median, trailing_median
from hazeline.operators.selection import sensor_rows, trailing_window

SPIKE_FACTOR = 2.0


def is_spike(
    baseline: str, factor: float = SPIKE_FACTOR, value: str = "pm25"
) -> Column:
    """Check that `baseline` is positive and `value` is at least `factor` times it; never null."""
    return expr(spike_sql(baseline, factor, value))


def spike_sql(baseline: str, factor: float = SPIKE_FACTOR, value: str = "pm25") -> str:
    """Return the `is_spike` predicate as a SQL string."""
    return f"coalesce({baseline} > 0 AND {value} >= {factor}D * {baseline}, false)"


def sensor_medians(readings: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute exact `median_pm25` per sensor. `weight` is the count column of aggregated input."""
    medians = exact_median(
        readings.filter("sensor_id IS NOT NULL"), ["sensor_id"], "pm25", weight
    )
    return medians.selectExpr("sensor_id", "median AS median_pm25")


def flag_spikes(
    readings: DataFrame,
    medians: DataFrame | None = None,
    factor: float = SPIKE_FACTOR,
    weight: str | None = None,
) -> DataFrame:
    """Add `median_pm25` and `is_anomaly`, computing `medians` from `readings` if not provided."""
    medians = sensor_medians(readings, weight) if medians is None else medians
    joined = lookup_join(nan_to_null(readings), medians, ["sensor_id"])
    return joined.withColumn("is_anomaly", is_spike("median_pm25", factor))


def recent_sensor_points(
    silver: DataFrame, hours: float, medians: DataFrame | None = None
) -> DataFrame:
    """Return the last `hours` of sensor data, with spikes flagged against full-history medians."""
    readings = sensor_rows(silver)
    medians = sensor_medians(readings) if medians is None else medians
    return flag_spikes(trailing_window(readings, hours), medians)


def spike_count(silver: DataFrame, hours: float = 1) -> DataFrame:
    """Return a single row with the number of `spikes` in the last `hours` of sensor data."""
    return recent_sensor_points(silver, hours).agg(
        count_if("is_anomaly").alias("spikes")
    )


def trailing_spikes(silver: DataFrame, days: int = 7, min_rows: int = 24) -> DataFrame:
    """Detect spikes against the median of the `days` calendar days before each reading's date.

    The rolling baseline tracks seasonality without look-ahead and requires at least `min_rows`
    readings.
    """
    readings = with_report_date(
        require_columns(sensor_rows(silver), ["recorded_at", "pm25"])
    )
    medians = trailing_median(readings, ["sensor_id"], "pm25", days)
    baselines = medians.filter(col("value_count") >= min_rows)
    return (
        lookup_join(readings, baselines, ["sensor_id", "report_date"], "inner")
        .filter(is_spike("median"))
        .selectExpr(
            "clean_id",
            "sensor_id",
            "recorded_at",
            "pm25",
            "median AS baseline_pm25",
            "value_count AS baseline_rows",
        )
    )
