"""Single-pass pre-aggregation of Silver and the monitoring page views derived from it.

Each view returns the same result as its counterpart in `monitoring`, which reads row-level data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    try_divide,
    when,
)

from hazeline.functions.numbers import percent
from hazeline.operators.cleaning import nan_to_null, require_columns, with_report_date
from hazeline.operators.gold import CITY_DAY_KEY
from hazeline.operators.selection import is_sensor_row, is_station_row

_POINT = ("city", "latitude", "longitude")


def summarise(silver: DataFrame) -> DataFrame:
    """Aggregate Silver by city, coordinates, date and source."""
    sensor_time = when(is_sensor_row() & isnotnull("sensor_id"), col("recorded_at"))
    grouped = with_report_date(nan_to_null(silver)).groupBy(
        *_POINT, "report_date", "source"
    )
    return grouped.agg(
        count("*").alias("rows"),
        expr("count_if(health_risk = 'CRITICAL') AS critical"),
        *(F.sum(name).alias(f"{name}_sum") for name in ("aqi_value", "pm25")),
        *(count(name).alias(f"{name}_count") for name in ("aqi_value", "pm25")),
        F.max("aqi_value").alias("top_aqi"),
        F.max(sensor_time).alias("newest_sensor_time"),
    )


def cities(summary: DataFrame) -> DataFrame:
    """Return `total_readings` for each non-null city."""
    by_city = summary.filter("city IS NOT NULL").groupBy("city")
    return by_city.agg(F.sum("rows").alias("total_readings"))


def row_count(summary: DataFrame) -> DataFrame:
    """Return a single row with the total row count as `rows`."""
    return summary.agg(_count_rows_where(lit(True)).alias("rows"))


def source_counts(summary: DataFrame) -> DataFrame:
    """Return a single row with the `sensor_rows` and `station_rows` counts."""
    n_sensor = _count_rows_where(is_sensor_row())
    n_station = _count_rows_where(is_station_row())
    return summary.agg(n_sensor.alias("sensor_rows"), n_station.alias("station_rows"))


def snapshot_kpis(summary: DataFrame) -> DataFrame:
    """Return a single row with `total_readings`, `avg_pm25` and `critical_pct`."""
    return summary.agg(
        _count_rows_where(lit(True)).alias("total_readings"),
        _mean("pm25").alias("avg_pm25"),
        percent(F.sum("critical"), F.sum("rows")).alias("critical_pct"),
    )


def daily_means(summary: DataFrame) -> DataFrame:
    """Compute the unrounded `avg_aqi` per city and day."""
    by_city_day = require_columns(summary, CITY_DAY_KEY).groupBy(*CITY_DAY_KEY)
    return by_city_day.agg(_mean("aqi_value").alias("avg_aqi"))


def station_map(summary: DataFrame) -> DataFrame:
    """Compute the mean AQI and reading count per city and coordinate pair."""
    by_point = require_columns(summary, _POINT).groupBy(*_POINT)
    return by_point.agg(
        _mean("aqi_value").alias("mean_aqi"), F.sum("rows").alias("reading_count")
    )


def _count_rows_where(condition: Column) -> Column:
    return coalesce(F.sum(when(condition, col("rows"))), lit(0))


def _mean(column: str) -> Column:
    return try_divide(F.sum(f"{column}_sum"), F.sum(f"{column}_count"))
