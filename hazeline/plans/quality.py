"""Plans for sensor and station data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.analytics import audits, health, history, sketches, spatial
from hazeline.sources.inputs import read_input


def rule_set_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor readings on which the standard and warehouse cleaning rules differ."""
    return audits.compare_rule_sets(read_input(spark, data_dir, "sensor_readings"))


def reported_aqi_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each sensor's reported AQI deviates from the AQI computed from PM2.5."""
    return audits.reported_aqi_audit(read_input(spark, data_dir, "sensor_readings"))


def registry_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unregistered sensors, sensors with no readings, and city or zone mismatches."""
    registry = read_input(spark, data_dir, "sensor_registry")
    return audits.registry_reconciliation(
        read_input(spark, data_dir, "sensor_readings"), registry
    )


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than two hours in each sensor's readings."""
    return health.sensor_outages(read_input(spark, data_dir, "sensor_readings"))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of six or more consecutive identical PM2.5 readings per sensor."""
    return health.stuck_sensor_runs(read_input(spark, data_dir, "sensor_readings"))


def sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's drift rate relative to the rest of its city, by month."""
    return health.sensor_drift(read_input(spark, data_dir, "silver_history"))


def weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate PM2.5 with wind speed, humidity and temperature for each sensor."""
    return health.weather_correlation(read_input(spark, data_dir, "sensor_readings"))


def stale_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest reading and flag stations that have stopped reporting."""
    return health.stale_stations(read_input(spark, data_dir, "station_readings"))


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's name and location history, with validity periods."""
    return history.station_history(read_input(spark, data_dir, "station_readings"))


def station_neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's daily PM2.5 with that of its three nearest neighbours."""
    return spatial.station_neighbour_check(
        read_input(spark, data_dir, "station_readings")
    )


def station_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group co-located stations into sites."""
    return spatial.station_sites(read_input(spark, data_dir, "station_readings"))


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sensor and reading counts per city and day, per day and overall."""
    return sketches.approx_active_sensors(
        read_input(spark, data_dir, "sensor_readings")
    )


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag between event time and ingestion time, per feed and day."""
    stations = read_input(spark, data_dir, "station_readings")
    return sketches.approx_ingest_lag(
        read_input(spark, data_dir, "sensor_readings"), stations
    )
