import math

import numpy as np
import pyarrow as pa
import pytest

from hazeline.llm.kmeans_tree import KMeansTree
from hazeline.llm.plans import embedding_neighbours, read_table
from hazeline.llm.vector_search import SearchConfig, nearest_neighbours
from tests.support import values


def create_embeddings_df(spark, rows):
    ids = [row[0] for row in rows]
    vectors = [row[1] for row in rows]
    columns = [pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(pa.float32()))]
    return spark.createDataFrame(pa.table(columns, ["vec_id", "embedding"]))


def recall(neighbours_df, embeddings_df, k):
    """Validate scores and ranking, then return recall@k. Assumes consecutive IDs from 0."""
    vectors = np.array(
        [row.embedding for row in embeddings_df.orderBy("vec_id").collect()]
    )
    results_by_query, hits = {}, []
    for row in neighbours_df.orderBy("query_id", "rank").collect():
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], abs=1e-10
        )
        results_by_query.setdefault(row.query_id, []).append((-row.score, row.vec_id))
        assert row.rank == len(results_by_query[row.query_id])
    assert results_by_query.keys() == set(range(0, len(vectors), 20))
    for query_id, results in results_by_query.items():
        scores = (vectors * vectors[query_id]).sum(axis=1)
        exact_top_k = [n for n in np.argsort(-scores, kind="stable") if n != query_id][
            :k
        ]
        assert results == sorted(set(results)) and len(results) == k
        hits += [vec_id in exact_top_k for _, vec_id in results]
    return np.mean(hits)


def test_recall_on_sample(spark, large_dir):
    embeddings_df = read_table(spark, large_dir, "embeddings")
    assert recall(embedding_neighbours(spark, large_dir), embeddings_df, 20) >= 0.9


def test_recall_with_subsampling_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(30, 12))[rng.integers(30, size=6000)]
    vectors = (vectors + rng.normal(0, 0.4, vectors.shape)) * rng.uniform(
        0.5, 2, (6000, 1)
    )
    vectors[::3] = 2 * vectors[0]
    embeddings_df = create_embeddings_df(spark, list(enumerate(vectors.tolist())))
    config = SearchConfig(
        sample_rows=900, leaf_sample_rows=20, calibration_queries=100, shard_rows=150
    )
    neighbours_df = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 20 = 0"), search=config
    )
    assert recall(neighbours_df, embeddings_df, 20) >= 0.9


def test_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (2, [2.0]),
        (4, [-1.0, 5.0, 7.0]),
    ]
    embeddings_df = create_embeddings_df(
        spark, [*rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    )
    embeddings_df = embeddings_df.selectExpr("*", "0 AS id", "0 AS score", "0 AS leaf")
    neighbours_df = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id = 1 OR vec_id >= 10")
    )
    assert values(neighbours_df, "rank", "vec_id", "score") == [
        (1, 2, 2.0),
        (2, 3, 2.0),
        (3, 4, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    assert (
        nearest_neighbours(
            create_embeddings_df(spark, rows), create_embeddings_df(spark, rows)
        ).collect()
        == []
    )


def test_best_bin_first_search_visits_all_leaves_starting_with_nearest():
    rng = np.random.default_rng(5)
    sample = np.eye(8).repeat(40, axis=0) + rng.normal(0, 0.02, (320, 8))
    tree = KMeansTree.fit(sample, branching=3, leaf_rows=40)
    leaves = tree.leaves_of(sample)
    for axis, query in enumerate(np.eye(8)):
        order = list(tree.best_bins(query))
        cluster_leaves = set(leaves[40 * axis :][:40])
        assert set(order[: len(cluster_leaves)]) == cluster_leaves and sorted(
            order
        ) == sorted(set(leaves))
