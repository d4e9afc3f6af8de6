"""Grid-based single-linkage clustering that avoids all-pairs comparisons in dense areas."""

from functools import reduce
from itertools import count, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from hazeline.functions.geo import explode_neighbour_cells, grid_cell, rounded_distance
from hazeline.operators.components import connected_components
from hazeline.operators.joins import lookup_join
from hazeline.session import materialize

# Keeps the cell diagonal below the linkage distance, and linked points at most two cells apart.
_CELLS_PER_LINK = 1.5
_FORWARD_CELL_OFFSETS = [
    offset for offset in product(range(-2, 3), repeat=2) if offset > (0, 0)
]
_SPLIT_FACTOR = 4


def with_single_linkage_cluster(
    points: DataFrame, id_column: str, max_distance: float
) -> DataFrame:
    """Add `cluster_id` (the lowest id in the point's cluster) and `cluster_size`.

    Clusters are the connected components formed by linking points at most `max_distance` degrees
    apart. Points in the same grid cell are always linked, so the graph has one node per cell.
    """
    cell_width = max_distance / _CELLS_PER_LINK
    cells = materialize(_cell_bounding_boxes(points, id_column, cell_width))
    components = connected_components(
        _linked_cell_pairs(points, cells, id_column, max_distance)
    )
    labelled = cells.join(components, expr("box.first_id = node"), "left").selectExpr(
        "cell_y", "cell_x", "box.size", "coalesce(root, box.first_id) AS cluster_id"
    )
    cluster_sizes = labelled.groupBy("cluster_id").agg(
        F.sum("size").alias("cluster_size")
    )
    clusters = lookup_join(labelled.drop("size"), cluster_sizes, ["cluster_id"])
    gridded_points = points.withColumns(grid_cell(cell_width))
    return lookup_join(gridded_points, clusters, ["cell_y", "cell_x"]).drop(
        "cell_y", "cell_x"
    )


def _cell_bounding_boxes(
    points: DataFrame, id_column: str, cell_width: float
) -> DataFrame:
    """Build a `box` struct per grid cell with its bounding box, point count and lowest-id point."""
    box = expr(f"""struct(
            cell_y, cell_x, count(*) AS size, min({id_column}) AS first_id,
            min_by(latitude, {id_column}) AS latitude, min_by(longitude, {id_column}) AS longitude,
            min(latitude) AS south, max(latitude) AS north,
            min(longitude) AS west, max(longitude) AS east
        ) AS box""")
    return (
        points.withColumns(grid_cell(cell_width)).groupBy("cell_y", "cell_x").agg(box)
    )


def _linked_cell_pairs(
    points: DataFrame, cells: DataFrame, id_column: str, max_distance: float
) -> DataFrame:
    """Return edges `(a, b)` between linked cells, identifying each cell by its lowest point id.

    A pair of boxes is linked if their lowest-id points are within `max_distance`, and pruned if
    their bounds are too far apart. Only unresolved pairs are subdivided and tested again. Boxes
    that contain a single position always resolve, so the loop terminates.
    """
    probes = cells.select(
        col("box").alias("one"), explode_neighbour_cells(_FORWARD_CELL_OFFSETS)
    )
    pairs = probes.join(cells, expr("near_y = cell_y AND near_x = cell_x")).selectExpr(
        "one.first_id AS a", "box.first_id AS b", "one", "box AS other"
    )
    is_candidate = (
        rounded_distance(
            _axis_distance("south", "north"), _axis_distance("west", "east")
        )
        <= max_distance
    )
    offsets = (expr(f"one.{axis} - other.{axis}") for axis in ("latitude", "longitude"))
    is_linked = rounded_distance(*offsets) <= max_distance

    edge_dfs = []
    for depth in count(1):
        pairs = materialize(pairs.filter(is_candidate))
        edge_dfs.append(pairs.filter(is_linked).select("a", "b").distinct())
        unresolved = pairs.join(edge_dfs[-1], ["a", "b"], "left_anti")
        if unresolved.isEmpty():
            return reduce(DataFrame.union, edge_dfs)
        child_boxes = _cell_bounding_boxes(
            points, id_column, max_distance / _CELLS_PER_LINK / _SPLIT_FACTOR**depth
        )
        pairs = _split_boxes(
            _split_boxes(unresolved, "one", child_boxes).filter(is_candidate),
            "other",
            child_boxes,
        )


def _axis_distance(low: str, high: str) -> Column:
    return expr(f"greatest(one.{low} - other.{high}, other.{low} - one.{high}, 0D)")


def _split_boxes(pairs: DataFrame, side: str, child_boxes: DataFrame) -> DataFrame:
    """Replace the box on the given `side` of each pair with its child boxes, one row per child."""
    conditions = (
        f"floor({axis} / {_SPLIT_FACTOR}) = {side}.{axis}"
        for axis in ("cell_y", "cell_x")
    )
    joined = pairs.join(child_boxes, expr(" AND ".join(conditions)))
    return joined.withColumn(side, col("box")).select(*pairs.columns)
