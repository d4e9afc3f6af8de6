"""Parse raw station API responses: station listings and each station's latest measurements.

Each body is parsed once, then fields are extracted by name and type. A type mismatch therefore
affects only that field, and a malformed body only that request. These functions accept either raw
or parsed rows; materialize the parsed rows if they are used more than once.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode,
    regexp_extract,
    struct,
)

from hazeline.operators.cleaning import filter_pollutants, dedupe_by_max
from hazeline.operators.joins import lookup_join
from hazeline.schemas import INPUT_SCHEMAS, STATION_SCHEMA, STATION_READING_SCHEMA
from hazeline.session import materialize, run_concurrently
from hazeline.sources.parquet import scan_parquet

log = logging.getLogger(__name__)

DEFAULT_COUNTRY = "PK"
BRONZE_POLLUTANTS = ("pm25", "pm10", "co2")

_LATEST_VALUES_PATH_PATTERN = r"\A/locations/(-?\d+)/latest\z"
_NUMBER_TYPES = {"bigint": "'BIGINT'", "double": "'BIGINT', 'DECIMAL', 'DOUBLE'"}


def _json_field_sql(variant_sql: str, path: str, dtype: str = "string") -> str:
    """Build SQL to extract a typed JSON field. Numeric types require JSON numbers, not strings."""
    value_sql = f"try_variant_get({variant_sql}, '$.{path}', '{dtype}')"
    if dtype not in _NUMBER_TYPES:
        return value_sql
    type_sql = f"substring_index(schema_of_variant(variant_get({variant_sql}, '$.{path}')), '(', 1)"
    return f"IF({type_sql} IN ({_NUMBER_TYPES[dtype]}), {value_sql}, NULL)"


_STATION_ENTRY_SQL = f"""struct(
    {_json_field_sql("e", "id", "bigint")} AS location_id,
    {_json_field_sql("e", "name")} AS station_name,
    {_json_field_sql("e", "locality")} AS locality,
    {_json_field_sql("e", "country.code")} AS country_code,
    {_json_field_sql("e", "coordinates.latitude", "double")} AS latitude,
    {_json_field_sql("e", "coordinates.longitude", "double")} AS longitude,
    transform({_json_field_sql("e", "sensors", "array<variant>")}, s -> struct(
        {_json_field_sql("s", "id", "bigint")} AS instrument_id,
        {_json_field_sql("s", "parameter.name")} AS pollutant_type,
        {_json_field_sql("s", "parameter.units")} AS unit
    )) AS sensors
)"""
_MEASUREMENT_ENTRY_SQL = f"""struct(
    {_json_field_sql("e", "sensorsId", "bigint")} AS id,
    {_json_field_sql("e", "sensors_id", "bigint")} AS other_id,
    {_json_field_sql("e", "value", "double")} AS pollutant_value,
    {_json_field_sql("e", "datetime.utc")} AS utc_time,
    {_json_field_sql("e", "datetime.local")} AS local_time
)"""


def scan_stations(
    spark: SparkSession,
    path: str,
    country: str = DEFAULT_COUNTRY,
    limit: int | None = None,
) -> DataFrame:
    """Read a country's stations from the raw listings at `path`. `limit` keeps the lowest IDs."""
    stations = latest_stations(
        scan_parquet(spark, path, INPUT_SCHEMAS["station_pages"]), country
    )
    return stations if limit is None else stations.orderBy("location_id").limit(limit)


def scan_measurements(spark: SparkSession, path: str) -> DataFrame:
    """Read measurements from the raw responses at `path`, logging and skipping failed requests."""
    responses = materialize(
        parse_responses(scan_parquet(spark, path, INPUT_SCHEMAS["station_responses"]))
    )
    log_failed_responses(responses)
    return flatten_measurements(responses)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace `body` with a `succeeded` flag and typed `results` (null if the array is missing)."""
    return _parse_json_body(pages, "true", _STATION_ENTRY_SQL)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse responses like `parse_pages`. Success requires a non-error status and a JSON object."""
    return _parse_json_body(responses, "http_status < 400", _MEASUREMENT_ENTRY_SQL)


def parse_and_materialize(pages: DataFrame, responses: DataFrame) -> list[DataFrame]:
    """Parse both inputs concurrently and materialize them in scratch space."""
    return run_concurrently(
        pages.sparkSession,
        lambda: materialize(parse_pages(pages)),
        lambda: materialize(parse_responses(responses)),
    )


def log_failed_responses(responses: DataFrame) -> int:
    """Log a warning if any requests failed, and return the failure count."""
    failures = parse_responses(responses).filter("NOT succeeded")
    failure_count, sample_path = failures.agg(count("*"), F.min("request_path")).first()
    if failure_count:
        log.warning(
            "Skipping %d failed station requests, such as %s",
            failure_count,
            sample_path,
        )
    return failure_count


def flatten_stations(pages: DataFrame) -> DataFrame:
    """Return one row per station entry that has an ID, with its metadata and `sensors` array."""
    entries = _explode_results(parse_pages(pages)).filter("location_id IS NOT NULL")
    stations = entries.withColumns(
        {
            "city": expr("coalesce(nullif(locality, ''), station_name)"),
            "country_code": coalesce("country_code", lit(DEFAULT_COUNTRY)),
        }
    )
    return stations.select(
        "fetch_id", "fetched_at", "entry_no", *STATION_SCHEMA, "sensors"
    )


def flatten_measurements(responses: DataFrame) -> DataFrame:
    """Explode successful responses into measurements, with raw timestamps in `recorded_text`."""
    location_id = regexp_extract(
        "request_path", _LATEST_VALUES_PATH_PATTERN, 1
    ).try_cast("bigint")
    return _explode_results(
        parse_responses(responses).withColumn("location_id", location_id)
    ).selectExpr(
        "response_id",
        "fetch_id",
        "fetched_at",
        "entry_no",
        "location_id",
        "coalesce(nullif(id, 0), other_id) AS instrument_id",
        "pollutant_value",
        "coalesce(nullif(utc_time, ''), local_time) AS recorded_text",
    )


def explode_station_sensors(stations: DataFrame) -> DataFrame:
    """Return the last listed pollutant and unit for each fetch, station and instrument."""
    instruments = _explode_instruments(stations).selectExpr(
        "fetch_id", "location_id", "sensor.*", "struct(entry_no, position) AS mention"
    )
    deduped_df = dedupe_by_max(
        instruments, ["fetch_id", "location_id", "instrument_id"], "mention"
    )
    return deduped_df.drop("mention")


def latest_stations(pages: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Return the latest record for each station in `country`."""
    latest_df = dedupe_by_max(
        flatten_stations(pages).drop("sensors").filter(col("country_code") == country),
        ["location_id"],
        struct("fetched_at", "fetch_id", "entry_no"),
        F.min("fetched_at").alias("first_listed_at"),
    )
    return latest_df.selectExpr(
        *STATION_SCHEMA, "first_listed_at", "fetched_at AS last_listed_at"
    )


def resolve_parameters(stations: DataFrame) -> DataFrame:
    """Return one row per station entry and instrument, keeping the last of any duplicate IDs."""
    later_ids = "slice(sensors.instrument_id, position + 2, size(sensors))"
    deduped_df = _explode_instruments(stations).filter(
        f"array_position({later_ids}, sensor.instrument_id) = 0"
    )
    return deduped_df.select("fetch_id", *STATION_SCHEMA, "sensor.*")


def join_station_metadata(measurements: DataFrame, instruments: DataFrame) -> DataFrame:
    """Join each measurement to its instrument and station metadata from the same fetch.

    Neither side is broadcast: both grow, and their exploded rows are far larger than their files.
    """
    join_keys = ["fetch_id", "location_id", "instrument_id"]
    return lookup_join(measurements, instruments.hint("merge"), join_keys, "inner")


def station_bronze(
    pages: DataFrame, responses: DataFrame, *extra_cols: str
) -> DataFrame:
    """Convert raw JSON to long-format Bronze rows plus any `extra_cols`. Timestamps remain strings.

    A response matches a station only if its request path uses the canonical ID: 7, not 007.
    """
    instruments = filter_pollutants(
        resolve_parameters(flatten_stations(pages)), BRONZE_POLLUTANTS
    )
    canonical_responses = responses.filter(
        ~col("request_path").rlike(r"\A/locations/(-0|0\d)")
    )
    readings = join_station_metadata(
        flatten_measurements(canonical_responses), instruments
    )
    bronze_df = readings.withColumnRenamed("recorded_text", "recorded_at")
    return bronze_df.select(*STATION_READING_SCHEMA, *extra_cols)


def _parse_json_body(df: DataFrame, condition_sql: str, entry_sql: str) -> DataFrame:
    """Parse `body` into `succeeded` and `results`, passing already parsed input through.

    Spark's parser ignores content after the first JSON value, so the body is wrapped in an array
    with a trailing checksum it cannot itself contain. The body is a single valid value only if the
    parser reaches that checksum.
    """
    if "body" not in df.columns:
        return df
    # JSON allows duplicate keys (last value wins). Spark supports this only via a session config.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parse_sql = f"IF({condition_sql}, try_parse_json(concat('[', body, ',', xxhash64(body), ']')), NULL)"
    checksum_matches = "try_variant_get(json, '$[1]', 'bigint') <=> xxhash64(body)"
    results_sql = f"transform(try_variant_get(json, '$[0].results', 'array<variant>'), e -> {entry_sql})"
    passthrough_cols = [name for name in df.columns if name != "body"]
    # The explodes block predicate pushdown, which would make downstream filters reparse the JSON.
    return (
        df.selectExpr("*", f"explode(array({parse_sql})) AS json")
        .selectExpr(
            *passthrough_cols,
            "json",
            rf"{checksum_matches} AND body RLIKE r'\A\s*\{{' AS succeeded",
        )
        .selectExpr("*", f"explode(array(IF(succeeded, {results_sql}, NULL)))")
        .selectExpr(*passthrough_cols, "succeeded", "col AS results")
    )


def _explode_results(parsed_df: DataFrame) -> DataFrame:
    """Explode `results` into one row per element, with its fields and a 1-based `entry_no`."""
    exploded_df = parsed_df.select("*", posexplode("results")).drop("results")
    return exploded_df.selectExpr("*", "pos + 1 AS entry_no", "col.*").drop(
        "pos", "col"
    )


def _explode_instruments(stations: DataFrame) -> DataFrame:
    instruments = stations.select(
        "*", posexplode("sensors").alias("position", "sensor")
    )
    return instruments.filter("sensor.instrument_id IS NOT NULL")
