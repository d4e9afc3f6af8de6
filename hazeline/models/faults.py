"""Unsupervised anomaly detection that separates device faults from real pollution events.

Three things are estimated from the readings: each sensor's baseline for every measure (for dust, by
hour of day), the hourly deviation of its peers (the other sensors in its city), and the typical
residual of healthy readings after accounting for both.

Real pollution raises PM2.5 and PM10 together, sometimes with CO2, while weather measures stay in
line with the rest of the city. A reading is therefore suspect if its two dust channels disagree, if
its dust is far below the city's, or if any other measure deviates on its own.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    when,
)

from hazeline.analytics.health import stuck_sensor_runs
from hazeline.analytics.spikes import SPIKE_FACTOR
from hazeline.functions.times import hour_number
from hazeline.models.measures import PHYSICAL_RANGES, measure_features
from hazeline.operators.cleaning import (
    in_range,
    nan_to_null,
    require_columns,
    with_report_date,
)
from hazeline.operators.joins import lookup_join
from hazeline.operators.silver import SENSOR_KEY
from hazeline.session import materialize

# Signals derived from the measures. The two dust channels are highly correlated, so they are
# decomposed into their mean and their difference.
_SIGNAL_EXPRESSIONS = {
    "dust": "coalesce((pm25 + pm10) / 2, pm25, pm10)",
    "dust_balance": "pm25 - pm10",
    "co2_ppm": "co2_ppm",
    "temperature_c": "temperature_c",
    "humidity_pct": "humidity_pct",
    "wind_speed_kmh": "wind_speed_kmh",
}

_ID_COLUMNS = ("reading_id", "sensor_id", "city", "recorded_at")
_SENSOR_HOUR_KEY = ("city", "hour", "sensor_id")
# Ratio of the standard deviation to the geometric mean absolute deviation for Gaussian noise.
_GEOMETRIC_MEAN_TO_SIGMA = 1.887
_MIN_DEVIATION = 0.002
# Prior weight, in days with no seasonality. Shrinks estimates from short histories towards zero.
_FLAT_DAYS = 2


def sensor_fault_scores(
    bronze: DataFrame,
    registry: DataFrame,
    fault_limit: float = 6,
    event_limit: float = 3,
    city_factor: float = SPIKE_FACTOR,
) -> DataFrame:
    """Score every reading that has a sensor ID and a timestamp, and assign it a `verdict`.

    `fault_score` and `event_score` are robust z-scores. At or above `fault_limit`, or with an
    out-of-range, stuck or missing value, the verdict is `device_fault` and `suspect` gives the
    reason. A reading without PM2.5 also scores as a fault, but has the verdict `no_pm25`. Otherwise,
    at or above `event_limit` it is `city_event` if the city's other sensors (`peer_count`) recorded
    at least half the rise, and `local_event` if not. All other readings are `normal`.

    Smog is too common to be a statistical outlier, so a reading that is part of a city-wide rise to
    `city_factor` times the dust baseline also scores `event_limit`. Larger rises score higher.
    """
    deviations = materialize(
        _baseline_deviations(_flag_evident_faults(bronze), registry)
    )
    min_fault_score = when(isnotnull("evident_fault"), fault_limit).otherwise(0.0)
    city_event_score = (
        expr("least(dust_city, 2 * dust)") * event_limit / math.log(city_factor)
    )
    is_faulty = col("fault_score") >= fault_limit
    verdict = (
        when(col("evident_fault") == "missing pm25", "no_pm25")
        .when(is_faulty, "device_fault")
        .when(col("event_score") < event_limit, "normal")
        .when(expr("dust_city >= dust / 2"), "city_event")
        .otherwise("local_event")
    )
    return (
        _with_z_scores(deviations)
        .withColumn("event_score", expr("greatest(dust / rise_sigma, dust_z, 0D)"))
        .withColumn("worst", _most_anomalous_signal(event_limit))
        .withColumn("fault_score", greatest("worst.z", min_fault_score))
        .withColumn("event_score", greatest("event_score", city_event_score))
        .select(
            *_ID_COLUMNS,
            "peer_count",
            "fault_score",
            "event_score",
            verdict.alias("verdict"),
            when(is_faulty, coalesce("evident_fault", "worst.signal")).alias("suspect"),
        )
    )


def _flag_evident_faults(bronze: DataFrame) -> DataFrame:
    """Add `evident_fault`, flagging missing PM2.5, an out-of-range measure or a stuck sensor."""
    join_keys = ["sensor_id", "pm25", "report_date"]
    stuck_runs = (
        stuck_sensor_runs(bronze)
        .selectExpr(
            "*", "explode(sequence(DATE(started_at), DATE(ended_at))) AS report_date"
        )
        .groupBy(*join_keys)
        .agg(
            F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at")
        )
    )
    range_faults = (
        when(isnotnull(name) & ~in_range(name, PHYSICAL_RANGES), name)
        for name in PHYSICAL_RANGES
    )
    stuck_fault = when(expr("recorded_at BETWEEN started_at AND ended_at"), "stuck")
    readings = with_report_date(nan_to_null(require_columns(bronze, SENSOR_KEY)))
    return lookup_join(readings, materialize(stuck_runs), join_keys).withColumn(
        "evident_fault",
        coalesce(when(isnull("pm25"), "missing pm25"), *range_faults, stuck_fault),
    )


def _baseline_deviations(flagged_readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute each signal's deviation from the sensor's baseline."""
    readings = flagged_readings.withColumns(measure_features())
    # If a sensor never reports a measure, assume it has no probe for it rather than a fault.
    missing_faults = (
        when(isnull(name) & isnotnull(f"{name}_usual"), f"missing {name}")
        for name in PHYSICAL_RANGES
    )
    signals = (
        f"FLOAT({signal}) AS {name}" for name, signal in _SIGNAL_EXPRESSIONS.items()
    )
    baselines = materialize(
        readings.groupBy("sensor_id")
        .agg(*(avg(name).alias(f"{name}_usual") for name in PHYSICAL_RANGES))
        .join(
            registry.selectExpr("sensor_id", "city AS registered_city"),
            "sensor_id",
            "left",
        )
    )
    return (
        lookup_join(readings, baselines, ["sensor_id"])
        .withColumn("evident_fault", coalesce("evident_fault", *missing_faults))
        .withColumns({name: expr(f"{name} - {name}_usual") for name in PHYSICAL_RANGES})
        .withColumn("city", coalesce("registered_city", "city"))
        .selectExpr(*_ID_COLUMNS, "evident_fault", *signals)
        .withColumn("hour", hour_number())
    )


def _with_z_scores(deviations: DataFrame) -> DataFrame:
    """Add a `_z` column per signal: the robust z-score of its residual from the peer mean."""
    with_peers = (
        lookup_join(
            deviations, materialize(_peer_mean_deviations(deviations)), _SENSOR_HOUR_KEY
        )
        .fillna(
            0,
            ["peer_count", "rhythm", *(f"{name}_city" for name in _SIGNAL_EXPRESSIONS)],
        )
        .withColumns(
            {"has_peers": col("peer_count") > 0, "dust": expr("dust - rhythm")}
        )
    )
    return lookup_join(
        with_peers, materialize(_residual_scales(with_peers)), ["has_peers"]
    ).withColumns(
        {
            f"{name}_z": expr(f"({name} - {name}_city) / {name}_sigma")
            for name in _SIGNAL_EXPRESSIONS
        }
    )


def _most_anomalous_signal(event_limit: float) -> Column:
    """Return a `(z, signal)` struct for the signal least explained by pollution."""
    no_event = col("event_score") < event_limit
    anomaly_scores = {name: F.abs(f"{name}_z") for name in _SIGNAL_EXPRESSIONS} | {
        "dust": -col("dust_z"),
        "co2_ppm": greatest(-col("co2_ppm_z"), when(no_event, col("co2_ppm_z"))),
    }
    return greatest(
        *(
            struct(z.alias("z"), lit(name).alias("signal"))
            for name, z in anomaly_scores.items()
        )
    )


def _peer_mean_deviations(deviations: DataFrame) -> DataFrame:
    """Compute the leave-one-out mean deviation of each sensor's peers, per city and hour.

    A sensor cannot bias its own reference, and peers have equal weight regardless of reporting rate.
    """
    sensor_hours = materialize(
        deviations.filter("city IS NOT NULL")
        .groupBy(*_SENSOR_HOUR_KEY)
        .agg(*(avg(name).alias(name) for name in _SIGNAL_EXPRESSIONS))
        .withColumn("rhythm", _hourly_seasonality())
        .withColumn("dust", expr("dust - rhythm"))
    )
    totals = (
        expr(f"{agg}({x}) AS {x}_{agg}")
        for x in _SIGNAL_EXPRESSIONS
        for agg in ("sum", "count")
    )
    city_totals = sensor_hours.groupBy("city", "hour").agg(
        expr("count(*) - 1 AS peer_count"), *totals
    )
    peer_means = (
        f"try_divide({x}_sum - coalesce({x}, 0), {x}_count - INT({x} IS NOT NULL)) AS {x}_city"
        for x in _SIGNAL_EXPRESSIONS
    )
    joined = lookup_join(sensor_hours, city_totals, ["city", "hour"])
    return joined.selectExpr(*_SENSOR_HOUR_KEY, "peer_count", "rhythm", *peer_means)


def _hourly_seasonality() -> Column:
    """For each sensor-hour row, estimate the mean dust deviation at that hour on other days."""
    hour_window = Window.partitionBy("sensor_id", pmod("hour", lit(24)))
    other_days_sum = F.sum("dust").over(hour_window) - col("dust")
    return other_days_sum / (count("dust").over(hour_window) - 1 + _FLAT_DAYS)


def _residual_scales(with_peers: DataFrame) -> DataFrame:
    """Estimate fleet-wide residual scales, using a geometric mean for robustness to faults."""

    def robust_sigma(deviation: str) -> Column:
        geometric_mean = f"exp(avg(ln(abs({deviation}) + {_MIN_DEVIATION}D)))"
        return expr(f"{_GEOMETRIC_MEAN_TO_SIGMA}D * {geometric_mean}")

    return with_peers.groupBy("has_peers").agg(
        robust_sigma("dust").alias("rise_sigma"),
        *(
            robust_sigma(f"{name} - {name}_city").alias(f"{name}_sigma")
            for name in _SIGNAL_EXPRESSIONS
        ),
    )
