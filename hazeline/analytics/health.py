"""Sensor and station health checks: outages, staleness, stuck values, drift and weather effects."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    expm1,
    expr,
    extract,
    inline_outer,
    isnotnull,
    isnull,
    lead,
    lit,
    log,
    regr_r2,
    regr_slope,
    stddev_pop,
    struct,
    trunc,
    try_divide,
    when,
)

from hazeline.functions.numbers import finite_or_null
from hazeline.functions.times import hour_number, seconds_between, span, utc_date
from hazeline.operators.cleaning import in_range, require_columns
from hazeline.operators.joins import lookup_join
from hazeline.operators.medians import exact_median
from hazeline.operators.runs import find_constant_runs
from hazeline.operators.selection import latest_timestamp, sensor_rows
from hazeline.operators.silver import SENSOR_KEY, dedupe_sensor_readings
from hazeline.session import materialize

WEATHER_MEASURES = ("wind_speed_kmh", "humidity_pct", "temperature_c")


def sensor_outages(bronze: DataFrame, hours: float = 2) -> DataFrame:
    """Find reporting gaps longer than `hours` (at least 1). `resumed_at` is null for ongoing gaps.

    Such a gap cannot fit within a clock hour, so only each hour's first and last timestamps matter.
    Each sensor's history is therefore aggregated to one row per hour before sorting.
    """
    if hours < 1:
        raise ValueError("An outage must be at least an hour long.")
    readings = require_columns(bronze, SENSOR_KEY)
    sensor_window = Window.partitionBy("sensor_id").orderBy("last_seen_at")
    gap_end = coalesce("resumed_at", latest_timestamp(readings))
    return (
        readings.groupBy("sensor_id", hour_number())
        .agg(
            F.min("recorded_at").alias("first_at"),
            F.max("recorded_at").alias("last_seen_at"),
        )
        .select(
            "sensor_id",
            "last_seen_at",
            lead("first_at").over(sensor_window).alias("resumed_at"),
        )
        .filter(gap_end > col("last_seen_at") + span(hours=hours))
        .withColumn("gap_seconds", seconds_between(col("last_seen_at"), gap_end))
    )


def stuck_sensor_runs(bronze: DataFrame, min_length: int = 6) -> DataFrame:
    """Find runs of consecutive valid readings in which a sensor's PM2.5 is constant."""
    readings = dedupe_sensor_readings(require_columns(bronze, SENSOR_KEY), "pm25")
    return find_constant_runs(readings, "sensor_id", "pm25", min_length)


def sensor_drift(
    silver: DataFrame, period: str = "month", min_hours: int = 72
) -> DataFrame:
    """Estimate each sensor's drift relative to its city's median, in percent per day.

    Returns one row per city, sensor and calendar `period` with readings, so timestamps from a reset
    clock are isolated in their own period. Fits a linear regression to the hourly log ratio of the
    sensor to its city's median sensor, which controls for weather and is robust to a drifting
    sensor. `trend_share` is the fraction of the ratio's variance explained by the fit (R-squared).

    `hour_count` counts the hours in which the sensor and at least two others reported. If it is
    below `min_hours`, the drift is null and `not_judged` gives the reason.
    """
    log_mean = log(avg(when(in_range("pm25") & (col("pm25") > 0), col("pm25"))))
    period_start = trunc(utc_date(), period).alias("period_start")
    hour = hour_number().alias("hour")
    hourly = materialize(
        sensor_rows(silver)
        .groupBy("city", "sensor_id", period_start, hour)
        .agg(log_mean.alias("level"))
    )
    valid_hourly = require_columns(hourly, ["city", "hour"])
    city_medians = exact_median(valid_hourly, ["city", "hour"], "level").filter(
        "value_count >= 3"
    )

    log_ratio = expr("level - median")
    day = when(isnotnull("median"), col("hour") / 24)
    # Round so floating-point noise is not mistaken for a trend when a sensor tracks the median.
    r_squared = when(F.round(stddev_pop(log_ratio), 9) > 0, regr_r2(log_ratio, day))
    skip_reason = (
        when(isnull("city"), "no city")
        .when(isnull("period_start"), "no time")
        .when(count("level") < min_hours, "too few hours")
        .when(count(log_ratio) < min_hours, "too few other sensors")
    )
    return (
        lookup_join(hourly, city_medians, ["city", "hour"])
        .groupBy("city", "sensor_id", "period_start")
        .agg(
            count(log_ratio).alias("hour_count"),
            when(skip_reason.isNull(), expm1(regr_slope(log_ratio, day)) * 100).alias(
                "drift_pct_per_day"
            ),
            when(skip_reason.isNull(), r_squared).alias("trend_share"),
            skip_reason.alias("not_judged"),
        )
    )


def stale_stations(bronze: DataFrame, hours: float = 48) -> DataFrame:
    """Return each station's latest timestamp, flagged if over `hours` behind the overall latest."""
    global_latest = latest_timestamp(bronze)
    station_latest = col("last_recorded_at")
    return (
        bronze.filter("location_id IS NOT NULL")
        .groupBy("location_id", "recorded_at")
        .agg(
            count("*").alias("rows"),
            F.max(struct("ingested_at", "raw_id", "station_name")).alias("latest"),
        )
        .groupBy("location_id")
        .agg(
            F.max("latest").station_name.alias("station_name"),
            F.sum("rows").alias("row_count"),
            count("recorded_at").alias("distinct_times"),
            F.max("recorded_at").alias("last_recorded_at"),
        )
        .withColumns(
            {
                "age_days": extract(lit("DAY"), global_latest - station_latest).cast(
                    "bigint"
                ),
                "is_stale": station_latest.isNull()
                | (station_latest < global_latest - span(hours=hours)),
            }
        )
    )


def weather_correlation(bronze: DataFrame) -> DataFrame:
    """Compute each weather measure's Pearson correlation with PM2.5 per sensor, where defined."""
    with_sensor_id = require_columns(bronze, ["sensor_id"])
    readings = dedupe_sensor_readings(with_sensor_id, "pm25", *WEATHER_MEASURES)
    correlations = array(*map(_correlation, WEATHER_MEASURES))
    per_sensor = readings.groupBy("sensor_id").agg(correlations.alias("measures"))
    return per_sensor.select("sensor_id", inline_outer("measures"))


def _correlation(measure: str) -> Column:
    x = finite_or_null(measure)
    y = when(x.isNotNull(), col("pm25"))
    is_defined = (count(x) >= 3) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    # The built-in `corr` raises an error on a constant column in ANSI mode.
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return struct(
        lit(measure).alias("measure"),
        count(x).alias("pair_count"),
        when(is_defined, finite_or_null(pearson)).alias("correlation"),
    )
