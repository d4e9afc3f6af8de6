"""Spatial analytics for stations: nearest neighbours, site clustering and AQI interpolation."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    lit,
    try_divide,
)

from hazeline.functions.geo import has_valid_coordinates, rounded_distance
from hazeline.operators.cleaning import (
    filter_pollutants,
    filter_positive,
    require_columns,
    require_finite,
    with_report_date,
)
from hazeline.operators.linkage import with_single_linkage_cluster
from hazeline.operators.neighbours import NearestNeighbourSearch
from hazeline.operators.selection import is_station_row
from hazeline.session import materialize

_LATEST_POSITION = (
    "max_by(latitude, raw_id) AS latitude",
    "max_by(longitude, raw_id) AS longitude",
)


def station_neighbour_check(
    bronze: DataFrame, k: int = 3, radius: float = 0.25
) -> DataFrame:
    """Compare each station's daily PM2.5 with the same-day mean of its `k` nearest neighbours."""
    pm25_df = require_columns(
        filter_pollutants(bronze, ["pm25"]), ["location_id", "recorded_at"]
    )
    readings = require_finite(
        filter_positive(pm25_df, "pollutant_value"),
        ["pollutant_value", "latitude", "longitude"],
    )
    station_days = materialize(
        with_report_date(readings)
        .groupBy("location_id", "report_date")
        .agg(avg("pollutant_value").alias("mean_pm25"), *map(expr, _LATEST_POSITION))
    )
    # Search for k + 1 neighbours because each station also matches itself.
    search = NearestNeighbourSearch(k + 1, ["location_id"], radius, by=["report_date"])
    neighbours = expr(
        f"slice(filter(nearest, n -> n.location_id <> location_id), 1, {k})"
    )
    return (
        search.run(station_days, station_days)
        .withColumn("others", neighbours)
        .selectExpr(
            "location_id",
            "report_date",
            "mean_pm25",
            "size(others) AS neighbour_count",
            "get(others, 0).location_id AS nearest_location_id",
            "try_divide(aggregate(others.mean_pm25, 0D, (total, one) -> total + one), size(others))"
            " AS neighbour_pm25",
        )
        .withColumn("ratio", try_divide("mean_pm25", "neighbour_pm25"))
    )


def station_sites(bronze: DataFrame, link_distance: float = 0.002) -> DataFrame:
    """Cluster stations into sites by single linkage, with links up to `link_distance` degrees."""
    stations = materialize(
        bronze.filter(isnotnull("location_id") & has_valid_coordinates())
        .groupBy("location_id")
        .agg(*map(expr, _LATEST_POSITION))
    )
    sites = with_single_linkage_cluster(stations, "location_id", link_distance)
    return sites.withColumnsRenamed(
        {"cluster_id": "site_id", "cluster_size": "site_size"}
    )


def aqi_grid(
    silver: DataFrame,
    cells_per_degree: int = 10,
    radius: float = 0.25,
    min_distance: float = 0.01,
) -> DataFrame:
    """Interpolate daily station AQI onto a grid using inverse squared distance weighting.

    Each point is exploded to the few cells within `radius`, which avoids a join. For weighting,
    the distance to a cell's centre is clamped to at least `min_distance`.
    """
    readings = require_columns(
        silver.filter(is_station_row()), ["recorded_at", "aqi_value"]
    )
    points = (
        with_report_date(readings.filter(has_valid_coordinates()))
        .groupBy("report_date", "latitude", "longitude")
        .agg(avg("aqi_value").alias("aqi"))
    )
    radius_cells = math.floor(radius * cells_per_degree + 0.5 + 1e-6)
    offsets = []
    for axis, cell_col in (("latitude", "cell_y"), ("longitude", "cell_x")):
        index = f"INT(floor({axis} * {cells_per_degree}))"
        cells = expr(
            f"explode(sequence({index} - {radius_cells}, {index} + {radius_cells}))"
        )
        points = points.withColumn(cell_col, cells)
        offsets.append(expr(f"({cell_col} + 0.5D) / {cells_per_degree} - {axis}"))
    return (
        points.withColumn("distance", rounded_distance(*offsets))
        .filter(col("distance") <= radius)
        .withColumn("weight", F.pow(greatest("distance", lit(min_distance)), -2))
        .groupBy("report_date", "cell_y", "cell_x")
        .agg(
            count("*").alias("point_count"),
            expr(
                "least(max(aqi), greatest(min(aqi), sum(aqi * weight) / sum(weight))) grid_aqi"
            ),
        )
    )
