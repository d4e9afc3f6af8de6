"""Views for the monitoring dashboard. Apply `select_cities` first to filter any view by city."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc_nulls_last,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
)

from hazeline.analytics.spikes import recent_sensor_points, spike_count
from hazeline.functions.aqi import display_band
from hazeline.functions.numbers import round_float_noise, percent
from hazeline.operators.cleaning import nan_to_null, dedupe_by_max, require_columns
from hazeline.operators.enrich import with_health_advisory
from hazeline.operators.index import with_display_band
from hazeline.operators.numbering import with_row_number
from hazeline.operators.selection import is_sensor_row, is_station_row, trailing_window
from hazeline.schemas import CLEAN_READING_SCHEMA

TREND_HOURS = 6
LATEST_ROWS = 25


def layer_counts(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count` of each named `layer`."""
    return union_counts(
        {name: df.selectExpr("count(*)") for name, df in layers.items()}
    )


def union_counts(counts: Mapping[str, DataFrame]) -> DataFrame:
    """Union single-value count DataFrames into rows of `layer` and `row_count`."""
    labelled_dfs = (
        count_df.select(lit(name), "*") for name, count_df in counts.items()
    )
    return reduce(DataFrame.union, labelled_dfs).toDF("layer", "row_count")


def source_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count Silver rows by source."""
    return [
        count_if(is_sensor_row()).alias("sensor_rows"),
        count_if(is_station_row()).alias("station_rows"),
    ]


def source_counts(silver: DataFrame) -> DataFrame:
    """Return one row with the `sensor_rows` and `station_rows` counts."""
    return silver.agg(*source_count_aggregates())


def distinct_cities(silver: DataFrame) -> DataFrame:
    """Return the distinct non-null cities in code point order."""
    return silver.select("city").filter("city IS NOT NULL").distinct().orderBy("city")


def city_source_counts(silver: DataFrame) -> DataFrame:
    """Count rows by source for each city and add its `picker_position` (null for a null city)."""
    counts = silver.groupBy("city").agg(
        *source_count_aggregates(), count("*").alias("total_rows")
    )
    return with_row_number(counts, "position", [asc_nulls_last("city")]).selectExpr(
        "city",
        "IF(city IS NULL, NULL, position) AS picker_position",
        "sensor_rows",
        "station_rows",
        "total_rows",
    )


def city_mean_aqi(gold: DataFrame) -> DataFrame:
    """Average each city's daily `avg_aqi`, weighting days equally regardless of reading count."""
    by_city = nan_to_null(gold).filter("city IS NOT NULL").groupBy("city")
    return by_city.agg(
        round_float_noise(avg("avg_aqi")).alias("mean_aqi"),
        count("avg_aqi").alias("day_count"),
    )


def city_aqi_ranking(gold: DataFrame) -> DataFrame:
    """Rank cities by descending mean AQI and add each one's display colour band."""
    ranked = with_row_number(city_mean_aqi(gold), "aqi_rank", _city_ranking_order())
    return with_display_band(ranked, "mean_aqi")


def worst_city(gold: DataFrame) -> DataFrame:
    """Return the city with the highest mean AQI, along with that mean."""
    return (
        city_mean_aqi(gold)
        .orderBy(*_city_ranking_order())
        .limit(1)
        .select("city", "mean_aqi")
    )


def critical_percentage() -> Column:
    """Return an aggregate for CRITICAL rows as a percentage of all rows, including unrated ones."""
    critical_count = expr("count_if(health_risk = 'CRITICAL')")
    return percent(critical_count, count("*")).alias("critical_pct")


def snapshot_kpis(silver: DataFrame) -> DataFrame:
    """Return one row with `total_readings`, `avg_pm25` and `critical_pct`."""
    return nan_to_null(silver).agg(
        count("*").alias("total_readings"),
        avg("pm25").alias("avg_pm25"),
        critical_percentage(),
    )


def metric_cards(silver: DataFrame) -> DataFrame:
    """Return the snapshot KPIs, the PM2.5 card's colour band and the last hour's spike count."""
    return (
        snapshot_kpis(silver)
        .withColumn("avg_pm25", round_float_noise("avg_pm25"))
        .select(
            "total_readings",
            "avg_pm25",
            display_band(col("avg_pm25") * 2).alias("pm25_band"),
            "critical_pct",
            spike_count(silver, hours=1).scalar().alias("spikes_last_hour"),
        )
    )


def station_map(silver: DataFrame) -> DataFrame:
    """Compute mean AQI by city and coordinates. Sensors share their city's centroid."""
    location_keys = ["city", "latitude", "longitude"]
    by_location = nan_to_null(require_columns(silver, location_keys)).groupBy(
        *location_keys
    )
    return by_location.agg(
        avg("aqi_value").alias("mean_aqi"), count("*").alias("reading_count")
    )


def sensor_trend(
    silver: DataFrame, hours: float = TREND_HOURS, medians: DataFrame | None = None
) -> DataFrame:
    """Return sensor readings from the last `hours` of data, sorted by time with spikes flagged.

    If `medians` is precomputed with `sensor_medians`, `silver` only needs to cover those hours.
    """
    output_cols = [
        "sensor_id",
        "city",
        "recorded_at",
        "pm25",
        "aqi_value",
        "is_anomaly",
    ]
    points = recent_sensor_points(silver, hours, medians).select(
        *_get_id_columns(silver), *output_cols
    )
    return points.orderBy("recorded_at", "sensor_id", *_get_id_columns(silver))


def spike_markers(silver: DataFrame, hours: float = TREND_HOURS) -> DataFrame:
    """Return the `sensor_trend` rows flagged as spikes."""
    return sensor_trend(silver, hours).filter("is_anomaly").drop("is_anomaly")


def worst_reading(silver: DataFrame, advisories: DataFrame) -> DataFrame:
    """Return the reading with the all-time highest AQI and the health advisory for its category."""
    output_cols = ["city", "aqi_value", "aqi_category", "health_risk", "recorded_at"]
    max_aqi_df = _get_top_n(silver, "aqi_value", 1).select(
        *_get_id_columns(silver), *output_cols
    )
    return with_health_advisory(max_aqi_df, advisories)


def latest_readings(silver: DataFrame, n: int = LATEST_ROWS) -> DataFrame:
    """Return the `n` most recent readings overall, numbered by `row_no`."""
    output_cols = [
        "city",
        "sensor_id",
        "source",
        "pm25",
        "aqi_value",
        "aqi_category",
        "health_risk",
    ]
    return _get_top_n(silver, "recorded_at", n).select(
        "row_no", *_get_id_columns(silver), "recorded_at", *output_cols
    )


def city_current_advisory(
    silver: DataFrame, cities: DataFrame, advisories: DataFrame, hours: float = 6
) -> DataFrame:
    """Return each listed city's highest-AQI reading in the last `hours` of data and its advisory."""
    output_cols = ["aqi_value", "aqi_category", "recorded_at"]
    recent_df = require_columns(trailing_window(silver, hours), ["city", "aqi_value"])
    max_aqi_df = dedupe_by_max(
        recent_df.select("city", "clean_id", *output_cols),
        ["city"],
        struct("aqi_value", "clean_id"),
        count("*").alias("current_readings"),
    )
    per_city = (
        cities.select("city")
        .join(max_aqi_df, "city", "left")
        .fillna({"current_readings": 0})
    )
    return with_health_advisory(
        per_city.select("city", "current_readings", *output_cols), advisories
    )


def _city_ranking_order() -> list[Column]:
    return [desc_nulls_last("mean_aqi"), asc("city")]


def _get_id_columns(silver: DataFrame) -> list[str]:
    """Return Silver's id column if present; the CSV export does not include it."""
    return ["clean_id"] if "clean_id" in silver.columns else []


def _get_top_n(silver: DataFrame, column: str, n: int) -> DataFrame:
    """Return the top `n` rows by `column`, numbered. Break ties by id, or else all data columns."""
    sort_keys = list(
        dict.fromkeys([column, *(_get_id_columns(silver) or CLEAN_READING_SCHEMA)])
    )
    fields = dict.fromkeys([*sort_keys, *CLEAN_READING_SCHEMA])
    top_df = nan_to_null(silver).orderBy(*map(desc_nulls_last, sort_keys)).limit(n)
    ranked = top_df.agg(
        sort_array(collect_list(struct(*fields)), asc=False).alias("top")
    )
    return ranked.select(posexplode("top")).selectExpr("pos + 1 AS row_no", "col.*")
