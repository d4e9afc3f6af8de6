"""Plans for hourly, daily, spatial and baseline air quality reports from Silver."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.analytics import background, daily, hourly, sketches, spatial, spikes
from hazeline.sources.inputs import read_input


def sensor_hourly_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's hourly PM2.5, filling gaps of up to three hours."""
    return hourly.sensor_hourly_filled(read_input(spark, data_dir, "silver_history"))


def sensor_rolling_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 24-hour mean PM2.5 and its AQI per sensor and hour."""
    return hourly.sensor_rolling_day(read_input(spark, data_dir, "silver_history"))


def city_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the NowCast concentration and AQI per city and hour."""
    return hourly.city_nowcast(read_input(spark, data_dir, "silver_history"))


def zone_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hour-of-day pollution profile per city and zone."""
    registry = read_input(spark, data_dir, "sensor_registry")
    return hourly.zone_hour_profile(
        read_input(spark, data_dir, "silver_history"), registry
    )


def sensor_station_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sensor and station readings per city and hour."""
    return hourly.sensor_station_hourly(read_input(spark, data_dir, "silver_history"))


def sensor_station_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each sensor reading to its city's latest station PM2.5 (three-hour lookback)."""
    return hourly.sensor_station_asof(read_input(spark, data_dir, "silver_history"))


def daily_worst_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three sensors with the worst air quality per city and day."""
    return daily.daily_worst_sensors(read_input(spark, data_dir, "silver_history"))


def risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the health risk distribution per city and day, with subtotals."""
    return daily.risk_rollup(read_input(spark, data_dir, "silver_history"))


def city_limit_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city's days with sufficient data coverage and 24-hour PM2.5 above 35 µg/m³."""
    return daily.city_limit_exceedances(read_input(spark, data_dir, "silver_history"))


def unhealthy_day_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive days on which a city's mean AQI exceeded 150."""
    return daily.unhealthy_day_streaks(read_input(spark, data_dir, "silver_history"))


def aqi_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily station AQI onto a 0.1-degree grid."""
    return spatial.aqi_grid(read_input(spark, data_dir, "silver_history"))


def trailing_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that are at least twice the sensor's median over the preceding week."""
    return spikes.trailing_spikes(read_input(spark, data_dir, "silver_history"))


def spike_free_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's baseline PM2.5 by iteratively removing spikes until none remain."""
    return background.spike_free_baseline(read_input(spark, data_dir, "silver_history"))


def approx_spike_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's approximate median PM2.5 and spike count."""
    return sketches.approx_spike_baseline(read_input(spark, data_dir, "silver_history"))


def approx_city_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate PM2.5 percentiles per city and day, and per city overall."""
    return sketches.approx_city_percentiles(
        read_input(spark, data_dir, "silver_history")
    )
