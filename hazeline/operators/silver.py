"""Transform Bronze to Silver using the standard rules or the warehouse rules used by SQL loads.

                   standard                       warehouse
duplicate kept     highest reading_id             latest ingested_at
band lookup        closed                         ladder
sensor location    city centroid                  none
station grain      station and timestamp          free-text locality and timestamp
station city       nearest configured city        free-text locality
PM10-only rows     kept, with a null AQI          dropped
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    count,
    expr,
    isnull,
    lit,
    min_by,
    try_divide,
    when,
)

from hazeline.functions.numbers import round_float_noise
from hazeline.operators.cleaning import (
    dedupe_keep_last,
    dedupe_latest_ingest,
    in_range,
    filter_pollutants,
    filter_positive,
    nan_to_null,
    normalize_timestamps,
    dedupe_by_max,
    require_columns,
    require_finite,
    validate_ranges,
    with_audit_time,
    with_report_date,
)
from hazeline.operators.enrich import snap_nearest_city, with_city_centroid
from hazeline.operators.index import (
    Lookup,
    classify_aqi,
    classify_pm25,
    classify_pm25_ladder,
    with_aqi,
    with_aqi_ladder,
)
from hazeline.operators.joins import lookup_join
from hazeline.schemas import (
    CLEAN_READING_SCHEMA,
    SENSOR_SOURCE,
    STATION_SCHEMA,
    STATION_SOURCE,
)

SENSOR_KEY = ("sensor_id", "recorded_at")
SENSOR_VALUE_COLUMNS = ("city", "pm25", "pm10", "co2_ppm", "aqi_value")
STATION_KEY = (*STATION_SCHEMA, "recorded_at")
PARTICULATES = ("pm25", "pm10")

# Sum and count per pollutant. Unlike means, these are additive across batches.
PARTICULATE_TOTALS = {
    "pm25_sum": "double",
    "pm25_count": "bigint",
    "pm10_sum": "double",
    "pm10_count": "bigint",
}


def conform_silver(df: DataFrame, source: str, *extra_columns: str) -> DataFrame:
    """Set `source` and select the Silver columns (null if missing), plus any `extra_columns`."""
    tagged = df.withColumn("source", lit(source))
    existing_columns = set(tagged.columns)
    columns = (
        name if name in existing_columns else f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in CLEAN_READING_SCHEMA.items()
    )
    return tagged.selectExpr(*columns, *extra_columns)


def valid_sensor_readings(bronze: DataFrame) -> DataFrame:
    """Keep readings that have an AQI and pass the PM2.5, CO2 and humidity range checks."""
    return validate_ranges(require_columns(bronze, ["aqi_value"]))


def dedupe_sensor_readings(bronze: DataFrame, *columns: str) -> DataFrame:
    """Return the key, id and `columns` of the last valid record per sensor and timestamp.

    Validation runs before deduplication, so an invalid duplicate never replaces a valid record.
    """
    valid = valid_sensor_readings(bronze).select(*SENSOR_KEY, "reading_id", *columns)
    return dedupe_keep_last(valid, SENSOR_KEY)


def silver_from_deduped(
    deduped: DataFrame,
    cities: DataFrame,
    *extra_columns: str,
    lookup: Lookup = "closed",
) -> DataFrame:
    """Convert deduplicated sensor readings to Silver.

    The logger's `aqi_value` is not recomputed, and labels are derived from `pm25`.
    """
    classify = {"closed": classify_pm25, "ladder": classify_pm25_ladder}[lookup]
    enriched = with_city_centroid(normalize_timestamps(nan_to_null(deduped)), cities)
    return conform_silver(classify(enriched), SENSOR_SOURCE, *extra_columns)


def sensor_silver(
    bronze: DataFrame,
    cities: DataFrame,
    lookup: Lookup = "closed",
    by_day: bool = False,
) -> DataFrame:
    """Validate and deduplicate sensor readings, then add AQI labels and city centroids.

    String timestamps are compared as strings, so the same instant in two formats yields two rows.
    """
    deduped = dedupe_sensor_readings(bronze, *SENSOR_VALUE_COLUMNS)
    if by_day:
        # Broadcast the fixed-size city list, since a shuffle join would undo the day partitioning.
        deduped = _repartition_by_day(deduped)
        cities = broadcast(cities)
    return silver_from_deduped(deduped, cities, lookup=lookup)


def sensor_silver_warehouse(bronze: DataFrame) -> DataFrame:
    """Clean sensor readings using the warehouse rules."""
    valid = valid_sensor_readings(bronze).select(
        *SENSOR_KEY, "reading_id", "ingested_at", *SENSOR_VALUE_COLUMNS
    )
    deduped = nan_to_null(dedupe_latest_ingest(valid, SENSOR_KEY))
    return conform_silver(classify_pm25_ladder(deduped), SENSOR_SOURCE)


def sensor_rejects(bronze: DataFrame) -> DataFrame:
    """Return the full rows dropped by `sensor_silver`, with a `reason` and any `kept_reading_id`."""
    reject_reason = (
        when(isnull("pm25"), "missing_pm25")
        .when(isnull("aqi_value"), "missing_aqi")
        .when(~in_range("pm25"), "pm25_range")
        .when(~in_range("co2_ppm"), "co2_range")
        .when(~in_range("humidity_pct"), "humidity_range")
    )
    invalid = (
        nan_to_null(bronze)
        .withColumn("reason", reject_reason)
        .filter("reason IS NOT NULL")
    )

    valid = valid_sensor_readings(bronze)
    duplicate_keys = (
        valid.groupBy(*SENSOR_KEY)
        .agg(F.max("reading_id").alias("kept_reading_id"), count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    superseded = (
        lookup_join(nan_to_null(valid), duplicate_keys, SENSOR_KEY, "inner")
        .filter("reading_id < kept_reading_id")
        .withColumn("reason", lit("superseded"))
    )
    return invalid.unionByName(superseded, allowMissingColumns=True)


def station_particulate_totals(bronze: DataFrame) -> DataFrame:
    """Convert each positive particulate measurement to a single-value sum and count.

    Rows with an incomplete station key or non-finite coordinates are dropped.
    """
    complete = require_columns(_particulate_values(bronze), STATION_KEY)
    valid = require_finite(complete, ["latitude", "longitude"])
    return valid.select(*STATION_KEY, *PARTICULATE_TOTALS)


def sum_particulate_totals(
    totals: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate particulate totals to one row per key."""
    sums = (expr(f"sum({name}) AS {name}") for name in PARTICULATE_TOTALS)
    return totals.groupBy(*keys).agg(*sums, *aggregates)


def pivot_by_station(bronze: DataFrame) -> DataFrame:
    """Pivot to particulate totals per station and timestamp, excluding incomplete station keys."""
    return sum_particulate_totals(station_particulate_totals(bronze), STATION_KEY)


def pivot_by_city(bronze: DataFrame) -> DataFrame:
    """Pivot to particulate totals per free-text locality and timestamp, including null keys.

    Coordinates come from the row with the lowest `raw_id` in each group, so they are deterministic.
    """
    coords = (min_by(axis, "raw_id").alias(axis) for axis in ("latitude", "longitude"))
    totals = sum_particulate_totals(
        _particulate_values(bronze), ["city", "recorded_at"], *coords
    )
    return nan_to_null(totals)


def with_aqi_from_totals(totals: DataFrame, lookup: Lookup = "closed") -> DataFrame:
    """Compute means from particulate totals, then add the resulting AQI and labels."""
    add_aqi, classify = {
        "closed": (with_aqi, classify_aqi),
        "ladder": (with_aqi_ladder, classify_pm25_ladder),
    }[lookup]
    return classify(add_aqi(_with_means(totals)))


def station_silver(
    bronze: DataFrame,
    cities: DataFrame,
    lookup: Lookup = "closed",
    by_day: bool = False,
) -> DataFrame:
    """Clean and pivot readings to one row per station and timestamp, mapped to the nearest city."""
    totals = pivot_by_station(bronze)
    classified = with_aqi_from_totals(
        _repartition_by_day(totals) if by_day else totals, lookup
    )
    return conform_silver(snap_nearest_city(classified, cities), STATION_SOURCE)


def station_silver_warehouse(bronze: DataFrame) -> DataFrame:
    """Clean station readings using the warehouse rules."""
    means = _with_means(pivot_by_city(bronze).filter("pm25_count > 0"))
    return conform_silver(classify_pm25_ladder(with_aqi_ladder(means)), STATION_SOURCE)


def union_sources(sensors: DataFrame, stations: DataFrame) -> DataFrame:
    """Union the cleaned sensor and station readings without deduplicating across sources."""
    return sensors.unionByName(stations)


def build_silver(
    sensors: DataFrame,
    stations: DataFrame,
    cities: DataFrame,
    as_of: datetime | None = None,
    lookup: Lookup = "closed",
    by_day: bool = False,
) -> DataFrame:
    """Build the Silver table from both Bronze tables, with the same `processed_at` on every row.

    `by_day` repartitions each source for writing to a date-partitioned table. This happens before
    classification and location enrichment, to keep those derived columns out of the shuffle.
    """
    silver = union_sources(
        sensor_silver(sensors, cities, lookup, by_day),
        station_silver(stations, cities, lookup, by_day),
    )
    return with_audit_time(silver, "processed_at", as_of)


def dedupe_reloaded_rows(silver: DataFrame) -> DataFrame:
    """Deduplicate on all data columns, keeping the lowest `clean_id` and adding a `copies` count."""
    inverted_id = bitwise_not("clean_id")
    df = nan_to_null(silver.select("clean_id", *CLEAN_READING_SCHEMA, "processed_at"))
    deduped = dedupe_by_max(
        df, list(CLEAN_READING_SCHEMA), inverted_id, count("*").alias("copies")
    )
    return deduped.select(*df.columns, "copies")


def _repartition_by_day(readings: DataFrame) -> DataFrame:
    """Rebalance by `report_date`, allowing large days to be split across partitions."""
    return with_report_date(normalize_timestamps(readings)).hint(
        "rebalance", "report_date"
    )


def _particulate_values(bronze: DataFrame) -> DataFrame:
    measurements = filter_positive(
        filter_pollutants(bronze, PARTICULATES), "pollutant_value"
    )
    return normalize_timestamps(measurements).selectExpr(
        "*",
        *(
            f"IF(pollutant_type = '{name}', pollutant_value, 0) {name}_sum"
            for name in PARTICULATES
        ),
        *(f"BIGINT(pollutant_type = '{name}') {name}_count" for name in PARTICULATES),
    )


def _with_means(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {
            name: round_float_noise(try_divide(f"{name}_sum", f"{name}_count"))
            for name in PARTICULATES
        }
    )
