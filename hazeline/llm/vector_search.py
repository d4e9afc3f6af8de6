"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector is assigned to a leaf. Queries probe leaves
in best-bin-first order. The number of probes (`nprobe`) is tuned to reach the target recall against
brute-force results for a sample of the queries.

Leaves are concatenated and partitioned into equal-sized shards, so a skewed leaf spans multiple
shards. Each query is routed to the shards of the leaves it probes; vectors are shuffled only to
their own shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    floor,
    from_json,
    inline,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from hazeline.functions.sql_text import identifier
from hazeline.llm.arrays import Ragged, lengths_to_offsets
from hazeline.llm.batches import with_arrow_columns
from hazeline.llm.kmeans_tree import KMeansTree
from hazeline.operators.joins import lookup_join
from hazeline.session import materialize

_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_QUERIES_PER_BATCH = 256


@dataclass(frozen=True)
class SearchConfig:
    """Search parameters and row limits that bound driver and task memory use."""

    neighbours: int = 20
    recall: float = 0.95
    # Maximum number of vectors used to fit the tree, sampled by lowest key hash.
    sample_rows: int = 32_768
    branching: int = 16
    leaf_sample_rows: int = 96
    # Maximum number of queries, sampled the same way, used to compute brute-force ground truth.
    calibration_queries: int = 256
    # Approximate per-task limit on both the number of vectors and the number of queries.
    shard_rows: int = 8_192


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Find the approximate top-k `vectors` by inner product for each row of `queries`.

    Returns `query_id`, `rank` (1-based; ties broken by lowest key), `vec_id`, the exact `score` in
    double precision, and the `calibrated_recall` of the search. A query never matches its own key,
    and returns fewer than k rows only when there are not enough candidates.

    Rows are skipped if the key is null or the vector is null, zero or has a null or non-finite
    component. Shorter vectors are zero-padded. Matches are deduplicated by key, keeping the highest
    score. Other columns are ignored. The result is empty if either input is empty.
    """
    valid_vectors = _filter_valid_vectors(vectors, key_col, vector_col)
    valid_queries = _filter_valid_vectors(queries, key_col, vector_col)
    sample = _sample_vectors(valid_vectors, search.sample_rows)
    query_sample = _sample_vectors(valid_queries, search.calibration_queries)
    if not len(sample) or not len(query_sample):
        empty_df = vectors.sparkSession.createDataFrame([], _MATCH_SCHEMA)
        return _top_k_by_score(empty_df, search.neighbours).withColumn(
            "calibrated_recall", lit(1.0)
        )

    tree = KMeansTree.fit(
        _to_matrix(sample["vector"]), search.branching, search.leaf_sample_rows
    )

    def assign_leaves(batch: pa.Array) -> list:
        return [tree.leaves_of(_to_matrix(batch, tree.centres.shape[1]))]

    index = materialize(
        with_arrow_columns(valid_vectors, col("vector"), assign_leaves, "leaf int")
    )
    leaf_sizes = np.zeros(len(tree.centres), np.int64)
    for leaf, count in index.groupBy("leaf").count().collect():
        leaf_sizes[leaf] = count
    nprobe, recall = _tune_nprobe(tree, index, query_sample, search)
    probes = materialize(
        _route_queries(valid_queries, tree, leaf_sizes, nprobe, search)
    )
    matches = _search_shards(
        index.withColumn("shard", _shard_id(leaf_sizes, search)), probes, search
    )
    return _top_k_by_score(matches, search.neighbours).withColumn(
        "calibrated_recall", lit(recall)
    )


def _filter_valid_vectors(df: DataFrame, key_col: str, vector_col: str) -> DataFrame:
    vectors = df.selectExpr(
        f"BIGINT({identifier(key_col)}) AS id", f"{identifier(vector_col)} AS vector"
    )
    is_finite = "forall(vector, x -> abs(x) < DOUBLE('infinity'))"
    return vectors.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)"
    )


def _sample_vectors(df: DataFrame, max_rows: int) -> pa.Table:
    ids = df.select("id").orderBy(xxhash64("id")).limit(max_rows)
    return (
        df.join(broadcast(ids), "id", "semi")
        .dropDuplicates(["id"])
        .toArrow()
        .sort_by("id")
    )


def _to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dim: int | None = None
) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padded or truncated to `dim` columns."""
    rows = Ragged.of_lists(
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(rows), rows.lengths.max(initial=dim or 0)))
    matrix[np.arange(matrix.shape[1]) < rows.lengths[:, None]] = rows.values
    return matrix[:, :dim]


def _top_k_by_score(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    deduped_df = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked_df = deduped_df.withColumn("rank", row_number().over(rank_window))
    return ranked_df.filter(col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _tune_nprobe(
    tree: KMeansTree, index: DataFrame, query_sample: pa.Table, search: SearchConfig
) -> tuple[int, float]:
    """Return the smallest `nprobe` meeting the target recall on `query_sample`, and its recall."""

    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _search_top_k(
                query_sample, pa.table(batch), search.neighbours
            ).to_batches()

    ground_truth = _top_k_by_score(
        index.mapInArrow(search_exact, _MATCH_SCHEMA), search.neighbours
    )
    true_neighbours = index.join(broadcast(ground_truth), col("id") == col("vec_id"))
    deduped_df = true_neighbours.groupBy("query_id", "id").agg(
        F.min("leaf").alias("leaf")
    )
    leaves_by_query = dict(
        deduped_df.groupBy("query_id").agg(collect_list("leaf")).collect()
    )

    hits_by_probe = np.zeros(len(tree.centres) + 1)
    queries = _to_matrix(query_sample["vector"], tree.centres.shape[1])
    for query_id, query in zip(query_sample["id"].to_pylist(), queries, strict=True):
        probe_ranks = {leaf: rank for rank, leaf in enumerate(tree.best_bins(query), 1)}
        for leaf in leaves_by_query.get(query_id, ()):
            hits_by_probe[probe_ranks[leaf]] += 1
    if not leaves_by_query:
        return 1, 1.0
    recall_by_nprobe = hits_by_probe.cumsum() / hits_by_probe.sum()
    nprobe = int(np.searchsorted(recall_by_nprobe, search.recall))
    return nprobe, float(recall_by_nprobe[nprobe])


def _balanced_shard_size(leaf_sizes: np.ndarray, search: SearchConfig) -> int:
    """Return the shard size that gives the fewest equal shards within `search.shard_rows`."""
    return math.ceil(leaf_sizes.sum() / math.ceil(leaf_sizes.sum() / search.shard_rows))


def _shard_id(leaf_sizes: np.ndarray, search: SearchConfig) -> Column:
    """Compute a vector's shard by hashing its ID to a position within its leaf's offset range."""

    def lookup_by_leaf(values: np.ndarray) -> Column:
        return from_json(lit(str(values.tolist())), "array<long>")[col("leaf")]

    pos = lookup_by_leaf(lengths_to_offsets(leaf_sizes)) + pmod(
        xxhash64("id"), lookup_by_leaf(leaf_sizes)
    )
    return floor(pos / _balanced_shard_size(leaf_sizes, search))


def _route_queries(
    queries: DataFrame,
    tree: KMeansTree,
    leaf_sizes: np.ndarray,
    nprobe: int,
    search: SearchConfig,
) -> DataFrame:
    """Return one row per query and target `shard`, with the `leaves` to probe in that shard."""
    shard_rows = _balanced_shard_size(leaf_sizes, search)
    shards_by_leaf = [
        range(start // shard_rows, (start + size - 1) // shard_rows + 1)
        for start, size in zip(
            lengths_to_offsets(leaf_sizes).tolist(), leaf_sizes.tolist(), strict=False
        )
    ]

    def route_query(query: np.ndarray) -> list[tuple[int, list[int]]]:
        leaves_by_shard, num_candidates = {}, 0
        for num_probed, leaf in enumerate(tree.best_bins(query), 1):
            for shard in shards_by_leaf[leaf]:
                leaves_by_shard.setdefault(shard, []).append(leaf)
            num_candidates += leaf_sizes[leaf]
            if num_probed >= nprobe and num_candidates > search.neighbours:
                break
        return list(leaves_by_shard.items())

    def route_batch(batch: pa.Array) -> list:
        return [list(map(route_query, _to_matrix(batch, tree.centres.shape[1])))]

    schema = "stops array<struct<shard long, leaves array<int>>>"
    routed_df = with_arrow_columns(
        queries, col("vector"), route_batch, schema, most_rows=_QUERIES_PER_BATCH
    )
    return routed_df.select("id", "vector", inline("stops"))


def _search_shards(
    index: DataFrame, probes: DataFrame, search: SearchConfig
) -> DataFrame:
    """Return each query's top-k matches per shard. Hot shards are salted with the `lane` column."""
    salt_counts = probes.groupBy("shard").agg(
        ceil(F.count("*") / search.shard_rows).alias("lanes")
    )
    salted_queries = lookup_join(probes, salt_counts, ["shard"], "inner").selectExpr(
        "id", "vector", "leaves", "shard", "pmod(xxhash64(id), lanes) AS lane"
    )
    salted_index = lookup_join(index, salt_counts, ["shard"], "inner").selectExpr(
        "id", "vector", "leaf", "shard", "explode(sequence(0, lanes - 1)) AS lane"
    )

    def search_group(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _search_top_k(queries, candidates, search.neighbours)

    keys = ("shard", "lane")
    return (
        salted_queries.groupBy(*keys)
        .cogroup(salted_index.groupBy(*keys))
        .applyInArrow(search_group, _MATCH_SCHEMA)
    )


def _search_top_k(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's top-k matches, restricted to its `leaves` if that column is present."""
    candidates = candidates.sort_by([("leaf", "ascending"), ("id", "ascending")])
    ids = candidates["id"].to_numpy()
    vectors = _to_matrix(candidates["vector"])
    is_distinct = np.ones(len(candidates), bool)
    is_distinct[1:] = (ids[1:] != ids[:-1]) | (vectors[1:] != vectors[:-1]).any(axis=1)
    ids = ids[is_distinct]
    vectors = vectors[is_distinct]
    leaves = candidates["leaf"].to_numpy()[is_distinct]

    matches = [pa.table({"query_id": ids[:0], "vec_id": ids[:0], "score": np.zeros(0)})]
    for offset in range(0, len(queries) if len(candidates) else 0, _QUERIES_PER_BATCH):
        batch = queries.slice(offset, _QUERIES_PER_BATCH)
        query_ids = batch["id"].to_numpy()
        query_vectors = _to_matrix(batch["vector"], vectors.shape[1])
        if "leaves" in batch.column_names:
            probes = Ragged.of_lists(batch["leaves"].combine_chunks())
            approx_scores = _masked_leaf_scores(query_vectors, probes, vectors, leaves)
        else:
            approx_scores = query_vectors @ vectors.T
        approx_scores[query_ids[:, None] == ids] = -np.inf
        query_idx, row_idx, scores = _rescore(approx_scores, query_vectors, vectors, k)
        order = np.lexsort((ids[row_idx], -scores, query_idx))
        top = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        matches.append(
            pa.table(
                [query_ids[query_idx[top]], ids[row_idx[top]], scores[top]],
                matches[0].schema,
            )
        )
    return pa.concat_tables(matches)


def _masked_leaf_scores(
    query_vectors: np.ndarray, probes: Ragged, vectors: np.ndarray, leaves: np.ndarray
) -> np.ndarray:
    """Compute inner products within each query's probed leaves; all other scores are `-inf`."""
    scores = np.full((len(query_vectors), len(vectors)), -np.inf)
    leaf_order = np.argsort(probes.values, kind="stable")
    probed_leaves, starts = np.unique(probes.values[leaf_order], return_index=True)
    for leaf, query_idx in zip(
        probed_leaves, np.split(probes.owners[leaf_order], starts[1:]), strict=True
    ):
        leaf_slice = slice(*np.searchsorted(leaves, [leaf, leaf + 1]))
        scores[query_idx, leaf_slice] = query_vectors[query_idx] @ vectors[leaf_slice].T
    return scores


def _rescore(
    approx_scores: np.ndarray, query_vectors: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, row index and exact score of each pair that could be in the top k.

    Matrix multiplication can round identical vectors' scores differently, breaking ties
    arbitrarily. Candidate scores are therefore recomputed one component at a time.
    """
    effective_k = min(k, len(vectors))
    tolerance = 1e-12 * np.abs(query_vectors) @ np.abs(vectors).max(axis=0)
    cutoff = (
        np.partition(approx_scores, -effective_k, axis=1)[:, -effective_k] - tolerance
    )
    query_idx, row_idx = np.nonzero(
        (approx_scores >= cutoff[:, None]) & (approx_scores > -np.inf)
    )
    scores = np.zeros(len(query_idx))
    for query_component, vector_component in zip(
        query_vectors.T, vectors.T, strict=True
    ):
        scores += query_component[query_idx] * vector_component[row_idx]
    return query_idx, row_idx, scores
