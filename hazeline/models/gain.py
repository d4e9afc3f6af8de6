"""Estimation of each sensor's gain relative to its city's common level.

The logarithm of a sensor's hourly mean is modelled as a level for its city and hour plus an offset
for the sensor, with a unit L2 penalty on the offsets. Given the offsets, the optimal level is a
simple mean. Substituting it gives a linear system in the offsets alone:

    offset + sum of (offset - mean offset of the hour) = sum of (y - mean y of the hour)

with both sums over the sensor's hours. The matrix would have an entry for each pair of sensors in
a city, so it is never built. The conjugate gradient method only needs matrix-vector products, which
take two joins.
"""

import logging
import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr

from hazeline.analytics.hourly import hourly_means
from hazeline.operators.joins import lookup_join
from hazeline.operators.selection import select_cities, sensor_rows
from hazeline.session import IterationCheckpoint, cached, materialize

log = logging.getLogger(__name__)

_SENSOR_KEY = ["city", "sensor_id"]
_HOUR_KEY = ["city", "hour"]

# The solver is considered stalled after this many consecutive iterations without a lower residual.
_PATIENCE = 50


def sensor_relative_gain(silver: DataFrame, tolerance: float = 5e-4) -> DataFrame:
    """Estimate each sensor's `gain`, exp(offset), within a relative `tolerance` of the exact value.

    Sensors are compared hour by hour to avoid bias for those that were only online in clean air.
    """
    readings = select_cities(sensor_rows(silver)).filter("pm25 > 0")
    observations = materialize(
        hourly_means(readings, *_SENSOR_KEY).select(
            *_SENSOR_KEY, "hour", F.log("pm25").alias("y")
        )
    )
    # An hour with only one sensor carries no information about that sensor's offset.
    shared_hours = (
        observations.groupBy(*_HOUR_KEY)
        .agg(avg("y").alias("level"), F.count("*").alias("sensors"))
        .filter("sensors > 1")
    )
    deviations = lookup_join(observations, shared_hours, _HOUR_KEY, "inner").selectExpr(
        *_SENSOR_KEY, "hour", "y - level AS excess"
    )
    with cached(deviations.repartition(*_SENSOR_KEY)) as by_sensor:
        offsets = _solve_conjugate_gradient(by_sensor, tolerance)
    return (
        observations.groupBy(*_SENSOR_KEY)
        .agg(F.count("*").alias("hour_count"))
        .join(offsets, _SENSOR_KEY, "left")
        .selectExpr(*_SENSOR_KEY, "hour_count", "exp(coalesce(offset, 0D)) AS gain")
    )


def _solve_conjugate_gradient(deviations: DataFrame, tolerance: float) -> DataFrame:
    """Run conjugate gradient for all cities in parallel, stopping each one when it converges.

    The matrix is the identity plus a graph Laplacian, so the error of each offset is bounded by
    its city's maximum absolute residual.
    """
    state = deviations.groupBy(*_SENSOR_KEY).agg(
        expr("count(*) + 1 AS diagonal"),
        expr("sum(excess) AS residual"),
        expr("0D AS offset"),
        expr("0D AS momentum"),
    )
    checkpoint = IterationCheckpoint()
    best_residual = math.inf
    best_iteration = 0
    for iteration in count():
        state = checkpoint.store(
            _with_matrix_vector_product(
                _with_search_direction(state), deviations, tolerance
            )
        )
        max_residual = state.agg(F.max("largest")).first()[0] or 0.0
        if max_residual <= tolerance:
            log.info("The gains settled after %d iterations", iteration)
            return state.select(*_SENSOR_KEY, "offset")
        if max_residual < best_residual:
            best_residual = max_residual
            best_iteration = iteration
        elif iteration - best_iteration >= _PATIENCE:
            raise ArithmeticError(
                f"The gains stalled at a residual of {best_residual:g}."
            )
        state = _update_offsets(state)


def _with_search_direction(state: DataFrame) -> DataFrame:
    """Add the next search `direction`, and the city's `energy` and `largest` residual.

    A city's exact offsets sum to zero. Centring the search directions too removes the one mode that
    converges slowly: a uniform shift of all offsets against all levels.
    """
    city_stats = state.groupBy("city").agg(
        expr("sum(residual * residual / diagonal) AS energy"),
        expr("avg(residual / diagonal) AS centre"),
        expr("max(abs(residual)) AS largest"),
    )
    return lookup_join(state, city_stats, ["city"]).withColumn(
        "direction", expr("residual / diagonal - centre + momentum * energy")
    )


def _with_matrix_vector_product(
    state: DataFrame, deviations: DataFrame, tolerance: float
) -> DataFrame:
    """Add `product`: the system matrix times `direction`, or null for converged cities."""
    unconverged = state.filter(col("largest") > tolerance)
    hour_means = (
        deviations.join(unconverged, _SENSOR_KEY)
        .groupBy(*_HOUR_KEY)
        .agg(avg("direction").alias("hour_mean"))
    )
    hour_mean_sums = (
        lookup_join(deviations, hour_means, _HOUR_KEY, "inner")
        .groupBy(*_SENSOR_KEY)
        .agg(F.sum("hour_mean").alias("common"))
    )
    joined = state.join(hour_mean_sums, _SENSOR_KEY, "left")
    return joined.selectExpr("*", "diagonal * direction - common AS product")


def _update_offsets(state: DataFrame) -> DataFrame:
    """Update each city's offsets and residuals using the optimal step size along `direction`."""
    step_size = expr("try_divide(first(energy), sum(direction * product)) AS step")
    return lookup_join(
        state, state.groupBy("city").agg(step_size), ["city"]
    ).selectExpr(
        *_SENSOR_KEY,
        "diagonal",
        "residual - coalesce(step * product, 0) AS residual",
        "offset + coalesce(step * direction, 0) AS offset",
        "coalesce(try_divide(direction, energy), 0) AS momentum",
    )
