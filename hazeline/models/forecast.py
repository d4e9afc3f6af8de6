"""One-hour-ahead PM2.5 forecasts for each city."""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, avg, col, expr, greatest, least, lit, log1p

from hazeline.analytics.hourly import hourly_means
from hazeline.functions.times import daily_harmonics, hour_start, utc_literal
from hazeline.models.evaluation import report_errors
from hazeline.operators.cleaning import SENSOR_RANGES
from hazeline.session import materialize

_LOOKBACK_HOURS = (3, 24, 168)


def city_pm25_forecast(
    silver: DataFrame, cities: DataFrame, train_before: datetime
) -> DataFrame:
    """Train on the hours before `train_before`, and forecast each later hour from its history.

    A single ridge regression for all cities predicts the hourly change in log PM2.5. Its features
    are the time of day and the previous hour's deviation from the trailing 3-hour, daily and weekly
    means.
    """
    city_hours = hourly_means(silver, "city").join(cities, "city", "left_semi")
    log_pm25 = log1p("pm25")
    previous = _trailing_mean(col("pm25"), 1)
    features = [
        _trailing_mean(log_pm25, lookback) - log1p(previous)
        for lookback in _LOOKBACK_HOURS
    ]
    examples = materialize(
        city_hours.select(
            "city",
            hour_start("hour").alias("hour_start"),
            col("pm25").alias("actual_pm25"),
            previous.alias("previous_pm25"),
            (log_pm25 - log1p(previous)).alias("label"),
            array(*features, *daily_harmonics("hour")).alias("features"),
        ).filter("previous_pm25 IS NOT NULL")
    ).withColumn("features", array_to_vector("features"))

    is_train = col("hour_start") < utc_literal(train_before)
    train_df = examples.filter(is_train)
    test_df = examples.filter(~is_train)
    forecast = col("previous_pm25")
    if not train_df.filter("label <> 0").isEmpty():
        test_df = (
            LinearRegression(regParam=1e-3, solver="normal")
            .fit(train_df)
            .transform(test_df)
        )
        low, high = map(lit, SENSOR_RANGES["pm25"])
        unclipped = expr("expm1(log1p(previous_pm25) + prediction)")
        forecast = greatest(low, least(high, unclipped))
    forecasts = test_df.select(
        "city",
        "hour_start",
        "actual_pm25",
        "previous_pm25",
        forecast.alias("forecast_pm25"),
    )
    report_errors(
        "PM2.5 forecast",
        forecasts,
        "actual_pm25",
        col("forecast_pm25"),
        col("previous_pm25"),
    )
    return forecasts


def _trailing_mean(value: Column, hours: int) -> Column:
    return avg(value).over(
        Window.partitionBy("city").orderBy("hour").rangeBetween(-hours, -1)
    )
