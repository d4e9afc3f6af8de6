"""Filter rows by source, city, severity and time."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from hazeline.functions.aqi import ALERT_SEVERITIES
from hazeline.functions.times import span, utc_literal, utc_now
from hazeline.schemas import ALERT_SCHEMA, SENSOR_SOURCE, STATION_SOURCE


def is_sensor_row() -> Column:
    """Return a predicate matching Silver rows from the sensor fleet."""
    return expr(f"source = '{SENSOR_SOURCE}'")


def is_station_row() -> Column:
    """Return a predicate matching Silver rows from monitoring stations."""
    return expr(f"source = '{STATION_SOURCE}'")


def sensor_rows(silver: DataFrame) -> DataFrame:
    """Return Silver sensor rows with a non-null `sensor_id`."""
    return silver.filter(is_sensor_row()).filter("sensor_id IS NOT NULL")


def select_cities(df: DataFrame, cities: Sequence[str] | None = None) -> DataFrame:
    """Filter to `cities`. `None` keeps rows with a non-null city; an empty list keeps all rows."""
    if cities is None:
        return df.filter("city IS NOT NULL")
    return df.filter(col("city").isin(*cities)) if cities else df


def severity_alerts(bronze: DataFrame, *leading_columns: str) -> DataFrame:
    """Return an alert per reading that is unhealthy for everyone, with `leading_columns` first."""
    return bronze.filter(col("severity").isin(*ALERT_SEVERITIES)).select(
        *leading_columns, *ALERT_SCHEMA
    )


def recency_cutoff(days: float, as_of: datetime | None = None) -> Column:
    """Return the timestamp `days` * 24 hours before `as_of`, which defaults to the current time."""
    return utc_literal((as_of or utc_now()) - timedelta(days=days))


def recent_days(
    df: DataFrame, days: float | None, as_of: datetime | None = None
) -> DataFrame:
    """Keep rows recorded at or after the cutoff, with no upper bound; `days=None` keeps all."""
    if days is None:
        return df
    cutoff = recency_cutoff(days, as_of)
    if "report_date" in df.columns:
        # Silver is partitioned by this column, so partition pruning avoids listing older files.
        df = df.filter(col("report_date") >= cutoff.cast("date"))
    return df.filter(col("recorded_at") >= cutoff)


def latest_timestamp(df: DataFrame, column: str = "recorded_at") -> Column:
    """Return the latest timestamp in `df` as a scalar subquery."""
    return df.agg(F.max(column)).scalar()


def trailing_window(df: DataFrame, hours: float) -> DataFrame:
    """Keep rows within `hours` of the latest timestamp in `df`, inclusive."""
    return df.filter(col("recorded_at") >= latest_timestamp(df) - span(hours=hours))
