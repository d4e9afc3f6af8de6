"""Add air quality index (AQI) and label columns. Missing inputs produce null results."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, lit

from hazeline.functions import aqi
from hazeline.functions.aqi import PM25_BANDS, Bands
from hazeline.functions.numbers import round_binary, round_half_away

Lookup = Literal["closed", "ladder"]

_LABEL_COLUMNS = ("aqi_category", "severity", "health_risk")


def with_breakpoint_band(df: DataFrame, bands: Bands = PM25_BANDS) -> DataFrame:
    """Add a `band` struct for the closed band containing `pm25`, defaulting to the last band."""
    return df.withColumn("band", aqi.closed_band("pm25", bands))


def with_aqi(df: DataFrame, bands: Bands = PM25_BANDS) -> DataFrame:
    """Compute `aqi_value` from `pm25` using closed bands, clamping `pm25` to their range."""
    aqi_value = aqi.interpolate(col("band"), greatest("pm25", lit(0.0)))
    unrounded = (
        with_breakpoint_band(df, bands).withColumn("aqi_value", aqi_value).drop("band")
    )
    return unrounded.withColumn("aqi_value", round_binary(col("aqi_value")))


def with_aqi_ladder(df: DataFrame, bands: Bands = PM25_BANDS) -> DataFrame:
    """Compute `aqi_value` using band upper bounds. The result is non-decreasing in `pm25`."""
    aqi_value = aqi.interpolate(col("band"), col("pm25"))
    banded = df.withColumn("band", aqi.ladder_band("pm25", bands))
    unrounded = banded.withColumn("aqi_value", aqi_value).drop("band")
    return unrounded.withColumn("aqi_value", round_half_away("aqi_value"))


def classify_pm25(df: DataFrame, bands: Bands = PM25_BANDS) -> DataFrame:
    """Set category, severity and health risk from the closed band of `pm25`."""
    return _with_labels(df, aqi.closed_band("pm25", bands), _LABEL_COLUMNS)


def classify_pm25_ladder(df: DataFrame, bands: Bands = PM25_BANDS) -> DataFrame:
    """Set category and health risk from the first band whose upper bound is at least `pm25`."""
    return _with_labels(
        df, aqi.ladder_band("pm25", bands), ("aqi_category", "health_risk")
    )


def classify_aqi(
    df: DataFrame, bands: Bands = PM25_BANDS, lookup: Lookup = "closed"
) -> DataFrame:
    """Set category, severity and health risk from `aqi_value`.

    The lookups differ between bands: 50.5 is Hazardous with "closed" but Moderate with "ladder".
    """
    find_band = {"closed": aqi.index_band, "ladder": aqi.index_ladder_band}[lookup]
    return _with_labels(df, find_band("aqi_value", bands), _LABEL_COLUMNS)


def with_display_band(
    df: DataFrame, column: str, bands: Bands = PM25_BANDS
) -> DataFrame:
    """Add `display_band` by mapping an AQI column to contiguous colour bands."""
    return df.withColumn("display_band", aqi.display_band(col(column), bands))


def _with_labels(df: DataFrame, band: Column, labels: Sequence[str]) -> DataFrame:
    fields = {label: expr(f"band.{label}") for label in labels}
    return df.withColumn("band", band).withColumns(fields).drop("band")
