"""Euclidean distances in degrees (no longitude wrap-around) and square grids for spatial search."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor, rint, sqrt

# Precision of rounded distances; points closer than this are indistinguishable.
DISTANCE_RESOLUTION = 1e-9


def squared_distance(delta_lat: Column, delta_lon: Column) -> Column:
    """Return the squared Euclidean distance for a latitude and longitude offset."""
    return delta_lat * delta_lat + delta_lon * delta_lon


def rounded_distance(delta_lat: Column, delta_lon: Column) -> Column:
    """Return the distance to nine decimals, so ties and thresholds ignore floating-point error."""
    return rint(sqrt(squared_distance(delta_lat, delta_lon)) * 1e9) / 1e9


def has_valid_coordinates() -> Column:
    """Check that `latitude` and `longitude` are within their valid ranges."""
    return expr("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")


def grid_cell(cell_size: float) -> dict[str, Column]:
    """Return the `cell_y` and `cell_x` grid index columns for cells of `cell_size` degrees."""
    return {
        "cell_y": floor(col("latitude") / cell_size),
        "cell_x": floor(col("longitude") / cell_size),
    }


def explode_neighbour_cells(offsets: Iterable[tuple[int, int]]) -> Column:
    """Explode each row into one (`near_y`, `near_x`) cell per offset from its grid cell."""
    cells = (
        f"struct(try_add(cell_y, {dy}) AS near_y, try_add(cell_x, {dx}) AS near_x)"
        for dy, dx in offsets
    )
    return expr(f"inline(array({', '.join(cells)}))")
