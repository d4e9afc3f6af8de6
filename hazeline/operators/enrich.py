"""Enrich readings with reference data: cities, the sensor registry and health advisories."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    from_json,
    get,
    lit,
    sqrt,
    transform,
)

from hazeline.functions.geo import squared_distance
from hazeline.functions.numbers import finite_or_null
from hazeline.operators.cleaning import nan_to_null, normalize_timestamps
from hazeline.operators.index import classify_pm25, with_aqi
from hazeline.operators.joins import lookup_join

NO_ADVICE = "\N{EM DASH}"

_COORDINATE_COLUMNS = ("latitude", "longitude")

# Limit inlined distance expressions so the generated method stays small enough to JIT-compile.
_MAX_INLINED_CITIES = 32


def with_city_centroid(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Add the city centroid's `latitude` and `longitude`, or nulls for unknown cities."""
    return lookup_join(df, cities.select("city", *_COORDINATE_COLUMNS), ["city"])


def with_sensor_registry(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Set `city` and `zone_type` from the registry, or to null for unregistered sensors."""
    sensor_locations = registry.select("sensor_id", "city", "zone_type")
    return lookup_join(df.drop("city", "zone_type"), sensor_locations, ["sensor_id"])


def with_health_advisory(df: DataFrame, advisories: DataFrame) -> DataFrame:
    """Add the `advice` for each row's `aqi_category`, defaulting to a dash."""
    joined = lookup_join(
        df, advisories.select("aqi_category", "advice"), ["aqi_category"]
    )
    return joined.fillna({"advice": NO_ADVICE})


def enrich_readings(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Convert device messages to Bronze readings with a location, AQI and UTC timestamp.

    No rows are validated or dropped, because Bronze retains everything that was ingested.
    """
    enriched = with_sensor_registry(
        normalize_timestamps(nan_to_null(messages)), registry
    )
    return classify_pm25(with_aqi(enriched)).drop("aqi_category", "health_risk")


def with_nearest_city(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Add `nearest_city` and `distance_deg` for the nearest centroid, with no distance limit.

    Ties are broken by `list_order`. Both columns are null unless the coordinates are finite.
    The city list is configuration and does not grow with the readings, so it is embedded as an
    array literal to avoid a shuffle. Spark runs higher-order array functions in interpreted mode,
    so the distance expressions are inlined when the list is short.
    """
    city_rows = sorted(
        cities.select("list_order", "city", *_COORDINATE_COLUMNS).collect()
    )
    cities_json = lit(json.dumps([city.asDict() for city in city_rows]))
    centroid_schema = "struct<city string, latitude double, longitude double>"
    centroids = from_json(cities_json, f"array<{centroid_schema}>")
    coords = {
        f"_{axis}": finite_or_null(col(axis).try_cast("double"))
        for axis in _COORDINATE_COLUMNS
    }

    def squared_distance_to(city: Column) -> Column:
        return squared_distance(
            *(col(f"_{axis}") - city[axis] for axis in _COORDINATE_COLUMNS)
        )

    if 0 < len(city_rows) <= _MAX_INLINED_CITIES:
        sq_distances = array(
            *(squared_distance_to(centroids[i]) for i in range(len(city_rows)))
        )
    else:
        sq_distances = transform(centroids, squared_distance_to)
    nearest_index = array_position("_squares", array_min("_squares")).cast("int") - 1
    nearest_columns = {
        "nearest_city": get(centroids, nearest_index).city,
        "distance_deg": sqrt(array_min("_squares")),
    }
    with_distances = df.withColumns(coords).withColumn("_squares", sq_distances)
    return with_distances.withColumns(nearest_columns).drop("_squares", *coords)


def snap_nearest_city(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Replace the free-text `city` reported by stations with the nearest configured city."""
    snapped = with_nearest_city(df, cities).withColumn("city", col("nearest_city"))
    return snapped.drop("nearest_city", "distance_deg")
