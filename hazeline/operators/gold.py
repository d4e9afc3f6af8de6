"""Aggregate Silver to Gold, with one row per city and UTC day. There are three variants:

                   city_daily       city_daily_warehouse    city_daily_live
rounding           all, half-even   means, away from zero   none
reading_count      all rows         all rows                rows with an AQI
null city or day   excluded         grouped separately      excluded
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from hazeline.functions.numbers import round_half_away, round_half_even
from hazeline.operators.cleaning import nan_to_null, require_columns, with_report_date
from hazeline.schemas import CITY_DAY_SCHEMA

CITY_DAY_KEY = ("city", "report_date")

# Maps each Gold mean column to its Silver source column.
MEAN_COLUMNS = {"avg_aqi": "aqi_value", "avg_pm25": "pm25", "avg_co2": "co2_ppm"}


def dated_city_rows(silver: DataFrame) -> DataFrame:
    """Return Silver rows that have a city and a timestamp, adding `report_date`."""
    return with_report_date(
        nan_to_null(require_columns(silver, ["city", "recorded_at"]))
    )


def city_daily(silver: DataFrame) -> DataFrame:
    """Compute daily metrics per city, rounded to one decimal place."""
    rounded = {
        name: round_half_even(name) for name in (*MEAN_COLUMNS, "max_aqi", "min_aqi")
    }
    return _aggregate_daily_metrics(dated_city_rows(silver)).withColumns(rounded)


def city_daily_warehouse(silver: DataFrame) -> DataFrame:
    """Compute daily metrics using the warehouse rules, which include every Silver row."""
    rounded = {name: round_half_away(name) for name in MEAN_COLUMNS}
    return _aggregate_daily_metrics(with_report_date(nan_to_null(silver))).withColumns(
        rounded
    )


def city_daily_live(silver: DataFrame) -> DataFrame:
    """Compute unrounded daily metrics as the dashboard's fallback when Gold is unavailable."""
    return _aggregate_daily_metrics(dated_city_rows(silver), counted="aqi_value_count")


def daily_mean_aqi(silver: DataFrame) -> DataFrame:
    """Compute only the `avg_aqi` of `city_daily`, avoiding the cost of the other metrics."""
    grouped = dated_city_rows(silver).groupBy(*CITY_DAY_KEY)
    return grouped.agg(round_half_even(avg("aqi_value")).alias("avg_aqi"))


def dominant_risk(
    per_risk: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the most frequent risk per key, given a `rows` count per key and `health_risk`.

    Ties are broken by ascending code point order. A key with only null risks gets null.
    """
    risk_mode = expr(
        "min(struct(-rows, health_risk)) FILTER (WHERE health_risk IS NOT NULL).health_risk"
    )
    return per_risk.groupBy(*keys).agg(risk_mode.alias("dominant_risk"), *aggregates)


def _aggregate_daily_metrics(df: DataFrame, counted: str = "rows") -> DataFrame:
    """Aggregate by city, day and risk, then roll up to city and day.

    Spark's `mode` needs only one aggregation, but disables codegen for the pass over all readings.
    With two stages, that pass is a plain hash aggregate and the second reads a few rows per day.
    """
    per_risk = df.groupBy(*CITY_DAY_KEY, "health_risk").agg(
        count("*").alias("rows"),
        F.max("aqi_value").alias("max_aqi"),
        F.min("aqi_value").alias("min_aqi"),
        *(expr(f"sum({name}) AS {name}_sum") for name in MEAN_COLUMNS.values()),
        *(expr(f"count({name}) AS {name}_count") for name in MEAN_COLUMNS.values()),
    )
    return dominant_risk(
        per_risk,
        CITY_DAY_KEY,
        F.sum(counted).alias("reading_count"),
        F.max("max_aqi").alias("max_aqi"),
        F.min("min_aqi").alias("min_aqi"),
        *(
            expr(f"try_divide(sum({name}_sum), sum({name}_count)) AS {alias}")
            for alias, name in MEAN_COLUMNS.items()
        ),
    ).select(*CITY_DAY_SCHEMA)
