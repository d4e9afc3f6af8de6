"""Plans for the monitoring dashboard: individual views and a full refresh."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hazeline.analytics import monitoring
from hazeline.analytics.spikes import flag_spikes
from hazeline.jobs import flows
from hazeline.jobs.dashboard import refresh_dashboard, scan_with_fallback
from hazeline.operators import selection
from hazeline.operators.cleaning import nan_to_null
from hazeline.operators.gold import daily_mean_aqi
from hazeline.operators.selection import select_cities, sensor_rows
from hazeline.sources.csv_files import write_csv
from hazeline.sources.inputs import input_path, read_csv_feed, read_input
from hazeline.sources.lake import SILVER, Lake, csv_columns


def dashboard_refresh(
    spark: SparkSession, data_dir: str, cities: Sequence[str] | None = None
) -> DataFrame:
    """Refresh every view for `cities` (default: all) and return the headline metrics."""
    advisories = read_input(spark, data_dir, "health_advisories")
    silver_path = input_path(data_dir, "silver_history")
    views = refresh_dashboard(Lake.scratch(spark), advisories, cities, silver_path)
    return views["headline"].drop("origin")


def gold_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    days: float = 2,
    as_of: datetime | None = datetime(2025, 3, 3, 18),
    cities: Sequence[str] | None = None,
) -> DataFrame:
    """Return per-city dashboard metrics from Silver and a stored Gold table of recent days."""
    advisories = read_input(spark, data_dir, "health_advisories")
    lake = Lake.scratch(spark)
    silver_path = input_path(data_dir, "silver_history")
    return flows.gold_to_dashboard(lake, advisories, days, as_of, cities, silver_path)


def csv_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute layer row counts and headline metrics from the CSV feeds, without using tables."""
    return flows.lines_to_dashboard(
        Lake.scratch(spark),
        read_csv_feed(spark, data_dir, "sensors"),
        read_csv_feed(spark, data_dir, "stations"),
        read_input(spark, data_dir, "city_centroids"),
        read_input(spark, data_dir, "health_advisories"),
    )


def dashboard_csv_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics and their `origin` from a lake with a Silver CSV but no tables."""
    lake = Lake.scratch(spark)
    write_csv(
        _read_silver(spark, data_dir).select(*csv_columns(SILVER)),
        lake.csv_path(SILVER),
    )
    scan_result = scan_with_fallback(lake)
    return scan_result.gold.withColumn("origin", lit(scan_result.origin))


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each layer, deriving Gold from Silver."""
    silver = _read_silver(spark, data_dir)
    layers = {
        "bronze_sensors": read_input(spark, data_dir, "sensor_readings"),
        "bronze_stations": read_input(spark, data_dir, "station_readings"),
        "silver": silver,
        "gold": daily_mean_aqi(silver),
    }
    return monitoring.layer_counts(layers)


def city_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's position in the city picker and its row count per source."""
    return monitoring.city_source_counts(_read_silver(spark, data_dir))


def city_aqi_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by mean daily AQI."""
    return monitoring.city_aqi_ranking(daily_mean_aqi(_read_silver(spark, data_dir)))


def worst_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city with the highest mean daily AQI, for the gauge chart."""
    return monitoring.worst_city(daily_mean_aqi(_read_silver(spark, data_dir)))


def chosen_cities_kpis(
    spark: SparkSession, data_dir: str, cities: Sequence[str] | None = None
) -> DataFrame:
    """Return the KPI cards for `cities` (default: those with `list_order` 1, 3 and 4).

    An empty sequence selects all rows.
    """
    if cities is None:
        defaults = read_input(spark, data_dir, "city_centroids").filter(
            "list_order IN (1, 3, 4)"
        )
        cities = [row.city for row in defaults.collect()]
    return monitoring.metric_cards(select_cities(_read_silver(spark, data_dir), cities))


def station_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean AQI for each location that has readings."""
    return monitoring.station_map(_read_silver(spark, data_dir))


def spike_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sensor readings, flagging PM2.5 values at least twice the sensor's median."""
    flagged = flag_spikes(sensor_rows(_read_silver(spark, data_dir)))
    return flagged.select(
        "clean_id", "sensor_id", "recorded_at", "pm25", "median_pm25", "is_anomaly"
    )


def sensor_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-sensor trend chart points for the last six hours of data, with spike flags."""
    return monitoring.sensor_trend(select_cities(_read_silver(spark, data_dir)))


def spike_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spike markers for the trend chart."""
    return monitoring.spike_markers(select_cities(_read_silver(spark, data_dir)))


def severity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate alerts from the logged severity of stored Bronze readings."""
    readings = nan_to_null(read_input(spark, data_dir, "sensor_readings"))
    return selection.severity_alerts(readings, "reading_id")


def worst_reading_advisory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading with the highest AQI and its health advisory."""
    advisories = read_input(spark, data_dir, "health_advisories")
    return monitoring.worst_reading(
        select_cities(_read_silver(spark, data_dir)), advisories
    )


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most recent readings."""
    return monitoring.latest_readings(select_cities(_read_silver(spark, data_dir)))


def city_current_advisory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed city's worst reading in the last six hours of data, with its advisory."""
    return monitoring.city_current_advisory(
        _read_silver(spark, data_dir),
        read_input(spark, data_dir, "city_centroids"),
        read_input(spark, data_dir, "health_advisories"),
    )


def _read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "silver_history")
