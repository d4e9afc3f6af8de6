"""PM2.5 estimation from PM10, for station rows that have no air quality index in Silver."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expm1,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from hazeline.functions.numbers import finite_or_null
from hazeline.functions.times import utc_literal
from hazeline.models.evaluation import report_errors
from hazeline.operators.joins import lookup_join
from hazeline.operators.selection import is_station_row

_COORDINATE_COLUMNS = ("latitude", "longitude")

# Shrinkage prior: a location's correction gets half weight at this many training rows.
_PRIOR_ROWS = 5
_MAX_EXPONENT = 700.0


def pm25_from_pm10(silver: DataFrame, train_before: datetime) -> DataFrame:
    """Train on rows with both pollutants before `train_before`, and estimate PM2.5 for the rest.

    The model is a log-log linear regression with a per-location correction, since the fraction of
    fine particles depends on a station's surroundings.
    """
    readings = (
        silver.filter(is_station_row())
        .filter("recorded_at IS NOT NULL")
        .withColumns(
            {
                name: finite_or_null(name)
                for name in ("pm25", "pm10", *_COORDINATE_COLUMNS)
            }
        )
        .filter("pm10 > 0")
        .selectExpr("*", "log1p(pm10) AS x", "log1p(greatest(pm25, 0D)) AS y")
    )
    is_train = isnotnull("pm25") & (col("recorded_at") < utc_literal(train_before))
    train_df = readings.filter(is_train)

    # The epsilon in the denominator shrinks the slope towards zero when PM10 has little variance.
    fit = train_df.selectExpr(
        "covar_pop(x, y) / (var_pop(x) + 1e-6D) AS slope",
        "avg(x) AS x",
        "avg(y) AS y",
        "avg(pm25) AS pm25",
    ).first()
    linear_estimate = (col("x") - lit(fit.x)) * lit(fit.slope) + lit(fit.y)
    corrections = train_df.groupBy(*_COORDINATE_COLUMNS).agg(
        (F.sum(col("y") - linear_estimate) / (count("*") + _PRIOR_ROWS)).alias(
            "correction"
        )
    )
    exponent = linear_estimate + coalesce("correction", lit(0.0))
    clipped = greatest(least(exponent, lit(_MAX_EXPONENT)), lit(0.0))
    estimates = lookup_join(
        readings.filter(~is_train), corrections, _COORDINATE_COLUMNS
    ).select(
        "clean_id",
        "pm10",
        "pm25",
        when(exponent.isNotNull(), expm1(clipped)).alias("estimated_pm25"),
    )
    report_errors(
        "PM2.5 from PM10", estimates, "pm25", col("estimated_pm25"), lit(fit.pm25)
    )
    return estimates
