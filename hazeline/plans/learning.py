"""Plans that fit and apply models to the inputs in a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from hazeline.models import (
    calibration,
    faults,
    forecast,
    gain,
    particulates,
    profiles,
    zones,
)
from hazeline.sources.inputs import read_input


def sensor_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear calibration for each sensor against its city's stations."""
    return calibration.sensor_calibration(read_input(spark, data_dir, "silver_history"))


def sensor_relative_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's gain relative to the citywide level."""
    return gain.sensor_relative_gain(read_input(spark, data_dir, "silver_history"))


def pm25_from_pm10(
    spark: SparkSession, data_dir: str, train_before: datetime = datetime(2025, 3, 2)
) -> DataFrame:
    """Estimate PM2.5 from PM10 for station rows that are missing PM2.5 or are held out."""
    return particulates.pm25_from_pm10(
        read_input(spark, data_dir, "silver_history"), train_before
    )


def city_pm25_forecast(
    spark: SparkSession, data_dir: str, train_before: datetime = datetime(2025, 3, 1)
) -> DataFrame:
    """Forecast each listed city's PM2.5 one hour ahead over the holdout period."""
    return forecast.city_pm25_forecast(
        read_input(spark, data_dir, "silver_history"),
        read_input(spark, data_dir, "city_centroids"),
        train_before,
    )


def zone_classifier(
    spark: SparkSession, data_dir: str, train_before: date = date(2025, 3, 19)
) -> DataFrame:
    """Predict the zone type for each sensor and day in the holdout period."""
    return zones.zone_classifier(
        read_input(spark, data_dir, "sensor_readings"),
        read_input(spark, data_dir, "sensor_registry"),
        train_before,
    )


def sensor_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sensors into four clusters by the shape of their diurnal PM2.5 profile."""
    return profiles.sensor_profile_clusters(
        read_input(spark, data_dir, "silver_history")
    )


def sensor_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sensor reading as normal, a device fault or a pollution event."""
    registry = read_input(spark, data_dir, "sensor_registry")
    return faults.sensor_fault_scores(
        read_input(spark, data_dir, "sensor_readings"), registry
    )
