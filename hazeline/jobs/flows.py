"""Multi-layer pipelines. Each overwrites its output, so reruns do not create duplicates."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.jobs.bronze import ingest_stations, rebuild_sensor_bronze
from hazeline.jobs.dashboard import (
    build_health_summary,
    layer_counts,
    refresh_dashboard,
)
from hazeline.jobs.gold import rebuild_gold, run_gold
from hazeline.jobs.silver import run_silver, store_silver
from hazeline.jobs.storing import log_counts
from hazeline.operators.cleaning import lower_case_columns
from hazeline.operators.index import Lookup
from hazeline.operators.selection import select_cities
from hazeline.operators.silver import (
    build_silver,
    sensor_silver_warehouse,
    station_silver_warehouse,
)
from hazeline.session import run_concurrently
from hazeline.sources.counting import Counts
from hazeline.sources.csv_lines import scan_csv_lines
from hazeline.sources.lake import (
    BRONZE_SENSORS,
    BRONZE_STATIONS,
    GOLD,
    SILVER,
    Lake,
    bronze_from_lines,
    create_layers,
)


def bronze_to_gold(
    lake: Lake,
    cities: DataFrame,
    *,
    from_csv: bool = False,
    sensors_at: str | None = None,
    stations_at: str | None = None,
    export_csv: bool = False,
    lookup: Lookup = "closed",
    recent_days: float | None = None,
    as_of: datetime | None = None,
) -> Counts:
    """Rebuild the Silver table from Bronze, then the Gold table from Silver."""
    silver_counts = run_silver(
        lake,
        cities,
        from_csv=from_csv,
        sensors_at=sensors_at,
        stations_at=stations_at,
        export_csv=export_csv,
        table_load="replace",
        lookup=lookup,
        as_of=as_of,
    )
    gold_counts = run_gold(
        lake,
        export_csv=export_csv,
        table_load="replace",
        recent_days=recent_days,
        as_of=as_of,
        silver_rows=silver_counts["silver_rows"],
    )
    return {**silver_counts, **gold_counts}


def landed_to_gold(
    lake: Lake,
    messages: DataFrame,
    registry: DataFrame,
    pages: DataFrame,
    responses: DataFrame,
    cities: DataFrame,
) -> Counts:
    """Rebuild all four layers from landed device messages and station JSON."""
    sensor_counts, (_, station_counts) = run_concurrently(
        lake.spark,
        lambda: rebuild_sensor_bronze(lake, messages, registry),
        lambda: ingest_stations(
            lake, pages, responses, export_csv=False, table_load="replace"
        ),
    )
    return {**sensor_counts, **station_counts, **bronze_to_gold(lake, cities)}


def warehouse_run(lake: Lake, sensors: DataFrame, stations: DataFrame) -> Counts:
    """Recreate the layers, load Bronze, and populate Silver and Gold using the warehouse rules."""
    create_layers(lake)
    raw_sensors = lake.table(BRONZE_SENSORS)
    raw_stations = lake.table(BRONZE_STATIONS)
    silver = lake.table(SILVER)
    return log_counts(
        "Warehouse run",
        bronze_sensor_rows=raw_sensors.append(lower_case_columns(sensors))["rows"],
        bronze_station_rows=raw_stations.append(lower_case_columns(stations))["rows"],
        sensor_rows=silver.append(sensor_silver_warehouse(raw_sensors.read()))["rows"],
        station_rows=silver.append(station_silver_warehouse(raw_stations.read()))[
            "rows"
        ],
        **rebuild_gold(lake),
    )


def gold_to_dashboard(
    lake: Lake,
    advisories: DataFrame,
    recent_days: float | None = None,
    as_of: datetime | None = None,
    cities: Sequence[str] | None = None,
    silver_path: str | None = None,
) -> DataFrame:
    """Overwrite Gold with the most recent days, then refresh the dashboard from Silver and Gold.

    Returns each selected city's AQI rank and its reading counts in all of Silver and in Gold.
    """
    lookback_options = {"recent_days": recent_days, "as_of": as_of}
    run_gold(
        lake,
        silver_at=silver_path,
        export_csv=False,
        table_load="replace",
        **lookback_options,
    )
    views = refresh_dashboard(lake, advisories, cities, silver_path, use_gold=True)
    gold_counts = (
        lake.snapshot(GOLD)
        .groupBy("city")
        .agg(F.sum("reading_count").alias("gold_readings"))
    )
    ranking_columns = ["day_count", "mean_aqi", "aqi_rank", "display_band"]
    ranking = views["city_aqi_ranking"].select("city", *ranking_columns)
    return (
        select_cities(views["cities"], cities)
        .join(gold_counts, "city", "left")
        .join(ranking, "city", "left")
        .fillna(0, ["gold_readings", "day_count", "display_band"])
        .withColumn("origin", views["headline"].select("origin").scalar())
    )


def csv_to_dashboard(
    lake: Lake,
    cities: DataFrame,
    advisories: DataFrame,
    sensors_at: str | None = None,
    stations_at: str | None = None,
) -> DataFrame:
    """Build the Silver CSV, dashboard views and layer counts from Bronze CSV files.

    No tables are required. Returns the result of `build_health_summary`.
    """
    sensor_lines = scan_csv_lines(
        lake.spark, sensors_at or lake.csv_path(BRONZE_SENSORS)
    )
    station_lines = scan_csv_lines(
        lake.spark, stations_at or lake.csv_path(BRONZE_STATIONS)
    )
    return lines_to_dashboard(lake, sensor_lines, station_lines, cities, advisories)


def lines_to_dashboard(
    lake: Lake,
    sensor_lines: DataFrame,
    station_lines: DataFrame,
    cities: DataFrame,
    advisories: DataFrame,
) -> DataFrame:
    """Run the `csv_to_dashboard` pipeline on DataFrames of raw CSV lines."""
    sensors = bronze_from_lines(sensor_lines, BRONZE_SENSORS)
    stations = bronze_from_lines(station_lines, BRONZE_STATIONS)
    store_silver(lake, build_silver(sensors, stations, cities))
    lines_by_layer = {"bronze_sensors": sensor_lines, "bronze_stations": station_lines}
    views = refresh_dashboard(lake, advisories)
    return build_health_summary(
        views["headline"], layer_counts(lake, logger_lines=lines_by_layer)
    )
