"""Plans that build the Gold daily city metrics from any upstream layer."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from hazeline.analytics.audits import run_metrics
from hazeline.jobs import flows
from hazeline.jobs.gold import rebuild_gold, refresh_gold, run_gold
from hazeline.jobs.restatement import restate_aqi
from hazeline.jobs.silver import copy_into_silver
from hazeline.operators import gold
from hazeline.operators.silver import build_silver
from hazeline.schemas import CITY_DAY_SCHEMA
from hazeline.sources.inputs import input_path, read_input
from hazeline.sources.lake import GOLD, Lake


def bronze_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver and Gold from Bronze and return daily air quality metrics per city."""
    lake = Lake.scratch(spark)
    flows.bronze_to_gold(
        lake,
        read_input(spark, data_dir, "city_centroids"),
        sensors_at=input_path(data_dir, "sensor_readings"),
        stations_at=input_path(data_dir, "station_readings"),
    )
    return _read_gold_metrics(lake)


def landed_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold from landed device messages and station JSON, writing every layer."""
    lake = Lake.scratch(spark)
    flows.landed_to_gold(
        lake,
        messages=read_input(spark, data_dir, "device_feed"),
        registry=read_input(spark, data_dir, "sensor_registry"),
        pages=read_input(spark, data_dir, "station_pages"),
        responses=read_input(spark, data_dir, "station_responses"),
        cities=read_input(spark, data_dir, "city_centroids"),
    )
    return _read_gold_metrics(lake)


def warehouse_script_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold using the warehouse rules, creating and loading the layers in a single run."""
    lake = Lake.scratch(spark)
    flows.warehouse_run(lake, *_read_bronze(spark, data_dir))
    return _read_gold_metrics(lake)


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold from the full Silver history."""
    lake = Lake.scratch(spark)
    run_gold(
        lake, silver_at=input_path(data_dir, "silver_history"), table_load="append"
    )
    return _read_gold_metrics(lake)


def gold_recent_days(
    spark: SparkSession,
    data_dir: str,
    days: float = 2,
    as_of: datetime = datetime(2025, 3, 3, 18),
) -> DataFrame:
    """Build Gold from Silver rows starting `days` days before `as_of`, with no upper bound."""
    lake = Lake.scratch(spark)
    silver_path = input_path(data_dir, "silver_history")
    run_gold(
        lake, silver_at=silver_path, table_load="append", recent_days=days, as_of=as_of
    )
    return _read_gold_metrics(lake)


def gold_rebuild(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Rebuild Gold `runs` times using the warehouse rules and return it. Reruns add no rows."""
    lake = Lake.scratch(spark)
    for _ in range(runs):
        rebuild_gold(lake, input_path(data_dir, "silver_history"))
    return lake.table(GOLD).read()


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, built_at: datetime = datetime(2025, 3, 3)
) -> DataFrame:
    """Build Gold from loads before `built_at`, refresh it, and return it with `merge_action`."""
    lake = Lake.scratch(spark)
    silver_path = input_path(data_dir, "silver_history")
    refresh_gold(lake, silver_path, loaded_before=built_at)
    changed_keys = refresh_gold(lake, silver_path)
    merge_action = (
        when(col("new_rows") == 0, "kept")
        .when(expr("new_rows = reading_count"), "inserted")
        .otherwise("updated")
    )
    metrics = _read_gold_metrics(lake).join(
        changed_keys, list(gold.CITY_DAY_KEY), "left"
    )
    return metrics.fillna({"new_rows": 0}).withColumn("merge_action", merge_action)


def aqi_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate a copy of Silver using the revised breakpoints and return Gold with the changes."""
    lake = Lake.scratch(spark)
    row_count = copy_into_silver(lake, read_input(spark, data_dir, "silver_history"))[
        "rows"
    ]
    run_gold(lake, export_csv=False, table_load="replace", silver_rows=row_count)
    return restate_aqi(lake)


def city_daily_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unrounded daily metrics directly from Silver, without writing any output."""
    return gold.city_daily_live(read_input(spark, data_dir, "silver_history"))


def run_audit(
    spark: SparkSession,
    data_dir: str,
    days: float = 2,
    as_of: datetime = datetime(2025, 3, 23, 18),
) -> DataFrame:
    """Return row counts for each Bronze-to-Gold step. Gold looks back `days` days from `as_of`."""
    sensors, stations = _read_bronze(spark, data_dir)
    silver = build_silver(
        sensors, stations, read_input(spark, data_dir, "city_centroids")
    )
    return run_metrics(sensors, stations, silver, days, as_of)


def _read_bronze(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_input(spark, data_dir, name)
        for name in ("sensor_readings", "station_readings")
    ]


def _read_gold_metrics(lake: Lake) -> DataFrame:
    return lake.table(GOLD).read().select(*CITY_DAY_SCHEMA)
