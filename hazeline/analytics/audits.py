"""Row-count audits and reconciliation checks across layers, sources and rule sets."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from hazeline.functions.aqi import closed_band, ladder_band
from hazeline.functions.numbers import round_float_noise
from hazeline.operators.cleaning import in_range, require_columns, with_report_date
from hazeline.operators.gold import CITY_DAY_KEY
from hazeline.operators.index import with_aqi_ladder
from hazeline.operators.selection import is_sensor_row, is_station_row, recency_cutoff
from hazeline.operators.silver import SENSOR_KEY, valid_sensor_readings
from hazeline.sources.station_json import parse_and_materialize, station_bronze


def run_metrics(
    sensors: DataFrame,
    stations: DataFrame,
    silver: DataFrame,
    days: float,
    as_of: datetime | None = None,
) -> DataFrame:
    """Summarize a run's row counts in one row, from both Bronze tables to Gold's last `days`."""
    conditions = {
        "silver_sensor_rows": is_sensor_row(),
        "silver_station_rows": is_station_row(),
        "silver_rows": lit(True),
        "timeless_rows": isnull("recorded_at"),
        "recent_rows": col("recorded_at") >= recency_cutoff(days, as_of),
    }
    city_days = with_report_date(silver).groupBy(*CITY_DAY_KEY)
    totals = city_days.agg(
        *(count_if(cond).alias(name) for name, cond in conditions.items())
    ).agg(
        *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in conditions),
        expr("count_if(city IS NOT NULL AND recent_rows > 0) AS gold_rows"),
    )
    return totals.select(
        sensors.agg(count("*")).scalar().alias("bronze_sensor_rows"),
        stations.agg(count("*")).scalar().alias("bronze_station_rows"),
        "*",
    )


def fetch_audit(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Count listed stations, responses, measurements and Bronze rows for each fetch run."""
    pages, responses = parse_and_materialize(pages, responses)
    station_counts = pages.select("fetch_id", array_size("results").alias("listed"))
    response_stats = responses.groupBy("fetch_id").agg(
        count("*").alias("responses"),
        count_if(~col("succeeded")).alias("failed_responses"),
        F.sum(array_size("results")).alias("measurements"),
    )
    bronze = station_bronze(pages, responses, "fetch_id")
    bronze_counts = bronze.groupBy("fetch_id").agg(count("*").alias("bronze_rows"))
    return (
        station_counts.selectExpr(
            "fetch_id",
            "listed IS NOT NULL AS page_readable",
            "BIGINT(listed) AS stations_listed",
        )
        .join(response_stats, "fetch_id", "left")
        .join(bronze_counts, "fetch_id", "left")
        .fillna(0)
    )


def compare_rule_sets(bronze: DataFrame) -> DataFrame:
    """Return readings whose results differ between the standard and warehouse rule sets."""
    reading = struct("reading_id", "pm25", "aqi_value")
    comparison = (
        valid_sensor_readings(bronze)
        .groupBy(xxhash64(*SENSOR_KEY), *SENSOR_KEY)
        .agg(
            max_by(reading, "reading_id").alias("band"),
            max_by(reading, struct("ingested_at", "reading_id")).alias("ladder"),
        )
        .select(*SENSOR_KEY, "band", "ladder")
    )
    for rule_set, classify in (("band", closed_band), ("ladder", ladder_band)):
        comparison = (
            comparison.selectExpr(
                "*",
                f"{rule_set}.reading_id AS {rule_set}_reading_id",
                f"{rule_set}.pm25 AS {rule_set}_pm25",
                f"{rule_set}.aqi_value AS {rule_set}_aqi",
            )
            .withColumn(
                f"{rule_set}_category", classify(f"{rule_set}_pm25").aqi_category
            )
            .drop(rule_set)
        )
    return comparison.filter(
        "band_pm25 <> ladder_pm25 OR band_aqi <> ladder_aqi OR band_category <> ladder_category"
    )


def reported_aqi_audit(bronze: DataFrame, tolerance: float = 2) -> DataFrame:
    """Measure the error between each sensor's reported AQI and the AQI computed from its PM2.5."""
    valid_df = require_columns(bronze, ["sensor_id", "aqi_value"]).filter(
        in_range("pm25")
    )
    return (
        with_aqi_ladder(valid_df.withColumnRenamed("aqi_value", "reported"))
        .withColumn("error", F.abs(round_float_noise(expr("reported - aqi_value"))))
        .groupBy("sensor_id")
        .agg(
            count("*").alias("checked_rows"),
            count_if(col("error") > tolerance).alias("off_rows"),
            avg("error").alias("mean_abs_error"),
            F.max("error").alias("max_abs_error"),
        )
    )


def registry_reconciliation(bronze: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the status and city/zone mismatch counts of each registered or reporting sensor."""
    reported_locations = (
        bronze.filter("sensor_id IS NOT NULL")
        .groupBy("sensor_id", "city", "zone_type")
        .agg(count("*").alias("rows"), F.max("ingested_at").alias("ingested_at"))
    )
    registered_locations = registry.selectExpr(
        "sensor_id",
        "city AS registered_city",
        "zone_type AS registered_zone",
        "true AS listed",
    )
    mismatch_sql = "sum(IF(listed AND rows > 0 AND NOT {} <=> {}, rows, 0))"
    status = (
        when(count("listed") == 0, "unregistered")
        .when(count("rows") == 0, "silent")
        .otherwise("reporting")
    )
    return (
        reported_locations.join(registered_locations, "sensor_id", "full")
        .groupBy("sensor_id")
        .agg(
            status.alias("status"),
            F.max("registered_city").alias("registered_city"),
            expr("coalesce(sum(rows), 0)").alias("reading_count"),
            expr(mismatch_sql.format("city", "registered_city")).alias(
                "city_mismatches"
            ),
            expr(mismatch_sql.format("zone_type", "registered_zone")).alias(
                "zone_mismatches"
            ),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )
