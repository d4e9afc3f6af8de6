"""Exact k-nearest-neighbour search on a density-adaptive grid."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    expr,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from hazeline.functions.geo import (
    DISTANCE_RESOLUTION,
    explode_neighbour_cells,
    grid_cell,
    rounded_distance,
)
from hazeline.session import materialize

_SITES_PER_CELL = 48
_GROWTH_FACTOR = 4
_MAX_CELL_WIDTH_DEG = 512.0


@dataclass(frozen=True)
class NearestNeighbourSearch:
    """Find each point's `k` nearest sites within `radius` that match on the `by` columns.

    Using the radius as the cell width would produce a quadratic number of pairs in dense areas.
    Instead, the search starts with cells that hold few sites, resolves points with `k` sites within
    one cell width, and retries the rest on a coarser grid. Unresolved points must be in sparse
    areas, so the number of candidate pairs stays linear in the number of rows.
    """

    k: int
    tie_break: Sequence[str]
    radius: float
    by: Sequence[str] = ()

    def run(self, points: DataFrame, sites: DataFrame) -> DataFrame:
        """Add `nearest` to `points`: an array of up to `k` site structs, ordered by distance.

        `points` must be distinct, and both inputs need finite `latitude` and `longitude`. Each
        struct contains `distance` and the site's columns.
        """
        sites = materialize(self._first_k(sites, [*self.by, "latitude", "longitude"]))
        *smaller_radii, max_radius = self._reaches(sites)
        resolved_dfs, unresolved = [], points
        for search_radius in smaller_radii:
            results = materialize(self._within(unresolved, sites, search_radius))
            resolved_dfs.append(results.filter(size("nearest") == self.k))
            unresolved = results.filter(size("nearest") < self.k).drop("nearest")
            if unresolved.isEmpty():
                break
        else:
            resolved_dfs.append(self._within(unresolved, sites, max_radius))
        return reduce(DataFrame.unionByName, resolved_dfs)

    def _first_k(self, sites: DataFrame, location_keys: Sequence[str]) -> DataFrame:
        """Keep the first `k` sites per location by `tie_break`; the rest can never be selected."""
        rank = row_number().over(
            Window.partitionBy(*location_keys).orderBy(*self.tie_break)
        )
        return (
            sites.withColumn("_rank", rank).filter(col("_rank") <= self.k).drop("_rank")
        )

    def _reaches(self, sites: DataFrame) -> list[float]:
        """Return ascending search radii, from a cell width with no overfull cells to `radius`."""
        radii = [min(self.radius, _MAX_CELL_WIDTH_DEG)]
        while radii[0] > DISTANCE_RESOLUTION:
            cells = sites.withColumns(grid_cell(radii[0])).groupBy(
                *self.by, "cell_y", "cell_x"
            )
            if cells.count().filter(col("count") > _SITES_PER_CELL).isEmpty():
                break
            radii.insert(0, radii[0] / _GROWTH_FACTOR)
        return radii

    def _within(
        self, points: DataFrame, sites: DataFrame, search_radius: float
    ) -> DataFrame:
        """Return every point with up to `k` of its nearest sites within `search_radius`."""
        cell = grid_cell(search_radius + 2 * DISTANCE_RESOLUTION)
        fields = dict.fromkeys([*self.tie_break, *sites.columns])
        gridded_sites = sites.select(struct(*fields).alias("site"), *cell.values())
        gridded_sites = gridded_sites.toDF("site", "site_y", "site_x")
        probes = points.withColumns(cell).select(
            "*", explode_neighbour_cells(product((-1, 0, 1), repeat=2))
        )

        distance = rounded_distance(
            expr("latitude - site.latitude"), expr("longitude - site.longitude")
        )
        conditions = [
            "near_y = site_y",
            "near_x = site_x",
            *(f"{c} = site.{c}" for c in self.by),
        ]
        within_radius = distance <= rounded_distance(lit(search_radius), lit(0.0))
        matches = probes.join(
            gridded_sites, expr(" AND ".join(conditions)) & within_radius
        )
        # Keep unmatched points with a union. Unlike an outer join, this lets Spark split skewed
        # partitions on the sites side.
        pairs = matches.unionByName(points, allowMissingColumns=True)

        distance_window = Window.partitionBy(*points.columns).orderBy(
            asc_nulls_last("distance"), *(f"site.{name}" for name in self.tie_break)
        )
        top_k = (
            pairs.withColumn("distance", distance)
            .withColumn("_rank", row_number().over(distance_window))
            .filter(col("_rank") <= self.k)
        )
        neighbour = when(col("site").isNotNull(), struct("distance", "site.*"))
        return top_k.groupBy(*points.columns).agg(
            sort_array(collect_list(neighbour)).alias("nearest")
        )
