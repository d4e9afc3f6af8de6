"""Linear calibration of each low-cost sensor against its city's reference stations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    least,
    regr_intercept,
    regr_slope,
)

from hazeline.analytics.hourly import hourly_means
from hazeline.functions.numbers import round_float_noise
from hazeline.operators.joins import lookup_join
from hazeline.operators.selection import is_station_row, select_cities, sensor_rows


def sensor_calibration(silver: DataFrame, min_pairs: int = 24) -> DataFrame:
    """Fit station mean = `slope` * sensor mean + `intercept` over their overlapping hours.

    `rmse` is the error after calibration, and `raw_rmse` is the error of the uncalibrated sensor.
    """
    readings = select_cities(silver)
    sensors = hourly_means(sensor_rows(readings), "city", "sensor_id")
    stations = hourly_means(readings.filter(is_station_row()), "city")
    pairs = lookup_join(
        sensors.select(
            "city", "sensor_id", "hour", round_float_noise("pm25").alias("x")
        ),
        stations.select("city", "hour", round_float_noise("pm25").alias("y")),
        ["city", "hour"],
        "inner",
    )
    # Window partitions stay small, with at most one pair per sensor and hour. Computing RMSE from
    # residuals is more numerically accurate than using a closed-form expression.
    sensor_window = Window.partitionBy("city", "sensor_id")
    fitted = pairs.withColumns(
        {
            "slope": regr_slope("y", "x").over(sensor_window),
            "intercept": regr_intercept("y", "x").over(sensor_window),
        }
    )
    return (
        fitted.groupBy("city", "sensor_id")
        .agg(
            count("*").alias("pair_count"),
            first("slope").alias("slope"),
            first("intercept").alias("intercept"),
            expr("sqrt(avg(pow(y - slope * x - intercept, 2))) AS rmse"),
            expr("sqrt(avg(pow(y - x, 2))) AS raw_rmse"),
            expr("min(x) < max(x) AS varies"),
        )
        .filter((col("pair_count") >= min_pairs) & col("varies"))
        .withColumn("rmse", least("rmse", "raw_rmse"))
        .drop("varies")
    )
