"""Plans for Bronze-to-Silver transformations and Silver table maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from hazeline.functions.times import utc_literal, utc_now
from hazeline.jobs import silver as jobs
from hazeline.operators import index, silver
from hazeline.operators.cleaning import filter_pollutants, nan_to_null
from hazeline.operators.enrich import with_nearest_city
from hazeline.schemas import CLEAN_READING_SCHEMA
from hazeline.sources.inputs import input_path, read_csv_feed, read_input
from hazeline.sources.lake import (
    BRONZE_SENSORS,
    BRONZE_STATIONS,
    SILVER,
    Lake,
    bronze_from_lines,
)


def sensor_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid version of each sensor reading, with labels and city centroid."""
    cities = read_input(spark, data_dir, "city_centroids")
    return silver.sensor_silver(read_input(spark, data_dir, "sensor_readings"), cities)


def station_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one row per station and timestamp, with AQI, labels and nearest city."""
    cities = read_input(spark, data_dir, "city_centroids")
    return silver.station_silver(
        read_input(spark, data_dir, "station_readings"), cities
    )


def sensor_silver_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor reading's last ingested valid version, labelled by contiguous bands."""
    return silver.sensor_silver_warehouse(
        read_input(spark, data_dir, "sensor_readings")
    )


def station_silver_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one row per raw locality and timestamp with PM2.5, using contiguous AQI bands."""
    return silver.station_silver_warehouse(
        read_input(spark, data_dir, "station_readings")
    )


def aqi_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AQI and labels for each station PM2.5 value using closed intervals."""
    return index.classify_pm25(index.with_aqi(_read_station_pm25(spark, data_dir)))


def aqi_by_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AQI and labels for each station PM2.5 value using upper-bound thresholds."""
    return index.classify_pm25_ladder(
        index.with_aqi_ladder(_read_station_pm25(spark, data_dir))
    )


def labels_by_reported_aqi(
    spark: SparkSession, data_dir: str, lookup: index.Lookup = "closed"
) -> DataFrame:
    """Classify each sensor reading by its reported AQI, ignoring PM2.5."""
    reported_aqi = read_input(spark, data_dir, "sensor_readings").select(
        "reading_id", "aqi_value"
    )
    return index.classify_aqi(nan_to_null(reported_aqi), lookup=lookup)


def station_nearest_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest listed city for each distinct location reported by a station."""
    group_cols = ["location_id", "latitude", "longitude"]
    readings = nan_to_null(read_input(spark, data_dir, "station_readings"))
    locations = readings.groupBy(*group_cols).agg(count("*").alias("reading_count"))
    matched = with_nearest_city(
        locations, read_input(spark, data_dir, "city_centroids")
    )
    return matched.select(*group_cols, "nearest_city", "distance_deg", "reading_count")


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Silver job on both Bronze tables and return the Silver table."""
    lake = Lake.scratch(spark)
    jobs.run_silver(
        lake,
        read_input(spark, data_dir, "city_centroids"),
        sensors_at=input_path(data_dir, "sensor_readings"),
        stations_at=input_path(data_dir, "station_readings"),
        table_load="append",
    )
    return lake.table(SILVER).read()


def csv_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Silver job on both CSV feeds and read back the Silver CSV."""
    sensors, stations = (
        bronze_from_lines(read_csv_feed(spark, data_dir, feed), layer)
        for feed, layer in (("sensors", BRONZE_SENSORS), ("stations", BRONZE_STATIONS))
    )
    cities = read_input(spark, data_dir, "city_centroids")
    lake = Lake.scratch(spark)
    jobs.store_silver(lake, silver.build_silver(sensors, stations, cities))
    return lake.read(SILVER, from_csv=True)


def sensor_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine sensor readings excluded from Silver and return them with rejection reasons."""
    lake = Lake.scratch(spark)
    jobs.quarantine_rejects(lake, read_input(spark, data_dir, "sensor_readings"))
    rejects = lake.table(jobs.QUARANTINE).read()
    return rejects.select(
        "reading_id", "sensor_id", "recorded_at", "reason", "kept_reading_id"
    )


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert sensor readings into a copy of Silver and return it with each row's `merge_action`."""
    lake, now = Lake.scratch(spark), utc_now()
    jobs.copy_into_silver(lake, read_input(spark, data_dir, "silver_history"))
    table = lake.table(SILVER)
    is_existing = col("clean_id") < table.next_id()
    bronze = read_input(spark, data_dir, "sensor_readings")
    jobs.upsert_sensor_readings(
        lake, bronze, read_input(spark, data_dir, "city_centroids"), now
    )
    merge_action = (
        when(~is_existing, "inserted")
        .when(col("processed_at") == utc_literal(now), "updated")
        .otherwise("kept")
    )
    stored_id = when(is_existing, col("clean_id")).alias("stored_id")
    return table.read().select(
        *CLEAN_READING_SCHEMA, stored_id, merge_action.alias("merge_action")
    )


def silver_rerun_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove Silver duplicates caused by repeated loads and return the deduplicated table."""
    lake = Lake.scratch(spark)
    jobs.remove_reloaded_copies(lake, read_input(spark, data_dir, "silver_history"))
    return lake.table(jobs.DEDUPLICATED_SILVER).read()


def _read_station_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = filter_pollutants(
        read_input(spark, data_dir, "station_readings"), ["pm25"]
    )
    return nan_to_null(readings.selectExpr("raw_id", "pollutant_value AS pm25"))
