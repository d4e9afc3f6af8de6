"""Helpers for connected components and lookup joins against intermediate results."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce

from hazeline.llm.batches import ship_library
from hazeline.operators.components import connected_components
from hazeline.session import materialize

# Broadcast threshold for a table with a few numeric columns: a few tens of megabytes.
BROADCAST_ROWS = 500_000
# Number of edges that a task merges into local components at a time.
EDGES_PER_BLOCK = 1_000_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame of at most `BROADCAST_ROWS` rows."""
    return broadcast(df) if df.count() <= BROADCAST_ROWS else df


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table and mark it for broadcast if it is small enough."""
    return broadcast_if_small(materialize(df))


def with_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each node's `root` from the output of `find_component_roots`, defaulting to `node`."""
    joined_df = nodes.join(broadcast_if_small(roots), "node", "left")
    return joined_df.withColumn("root", coalesce("root", "node"))


def find_component_roots(
    edges: DataFrame, block_links: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Run `connected_components` on edges between integer nodes, in fewer distributed passes.

    Each block of edges is first reduced to star graphs, leaving only cross-block paths to resolve.
    """
    ship_library(edges.sparkSession)

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = []
        for batch in batches:
            block.append(batch)
            if sum(map(len, block)) >= block_links:
                yield _reduce_to_stars(pa.Table.from_batches(block))
                block = []
        if block:
            yield _reduce_to_stars(pa.Table.from_batches(block))

    materialized_df = materialize(edges.select("a", "b"))
    coalesced_df = materialized_df.coalesce(1 + materialized_df.count() // block_links)
    return connected_components(
        coalesced_df.mapInArrow(reduce_partition, "a long, b long")
    )


def _reduce_to_stars(edges: pa.Table) -> pa.RecordBatch:
    """Return an edge from each node to the smallest node in its local connected component."""
    nodes, endpoints = np.unique(
        [column.to_numpy() for column in edges.columns], return_inverse=True
    )
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return pa.record_batch({"a": nodes, "b": nodes[roots]})
