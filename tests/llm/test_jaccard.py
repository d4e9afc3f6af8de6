import random
import string
from collections import defaultdict
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hazeline.llm import jaccard, linking
from hazeline.llm.arrays import Ragged
from hazeline.llm.jaccard import near_duplicate_components, similar_pairs
from hazeline.llm.linking import find_component_roots
from hazeline.llm.parity_sketch import SimilarityConfig, Sketches, shingle_sets
from hazeline.llm.plans import near_duplicates
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, random_text, split_words
from tests.support import settings, values

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width=5):
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_components(texts, similarity=SimilarityConfig()):
    """Return the expected connected component rows and the Jaccard similarity of each edge."""
    sets = {n: shingles(t, similarity.words) for n, t in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id in sorted(sets):
        for shingle in sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    edges, component_ids = {}, {doc_id: doc_id for doc_id in sets}
    posting_lists = set(map(tuple, inverted_index.values()))
    for a, b in {
        pair for doc_ids in posting_lists for pair in combinations(doc_ids, 2)
    }:
        intersection_size = len(sets[a] & sets[b])
        union_size = len(sets[a]) + len(sets[b]) - intersection_size
        if 100 * intersection_size >= similarity.percent * union_size:
            edges[a, b] = intersection_size / union_size
            min_root, max_root = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                n: min_root if root == max_root else root
                for n, root in component_ids.items()
            }
    return [(n, len(sets[n]), component_ids[n]) for n in sorted(sets)], edges


@pytest.fixture(scope="module")
def drifting():
    """Generate groups of edited texts, many near the similarity threshold and a band boundary."""
    rng, texts = random.Random(3), []
    for length in (6, 8, 12, 30, 62, 70, 80, 250, 290):
        variants = [random_text(length, length)]
        for edit in range(25):
            words = list(rng.choice(variants))
            start = rng.randrange(len(words) + 1)
            max_span = length // 5 + 1
            words[start : start + rng.randint(0, max_span)] = random_text(
                edit, rng.randint(0, max_span)
            )
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


def test_sample_matches_brute_force(spark, sample_dir, sample_texts):
    assert (
        values(near_duplicates(spark, sample_dir))
        == brute_force_components(sample_texts)[0]
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(words=2, percent=60)]
)
def test_near_threshold_and_edge_case_texts_match_brute_force(
    spark, drifting, similarity
):
    exactly_at_threshold = ["a b c d e f g", "A B C D E F G H", "É b", "é b"]
    texts = drifting + EDGE_CASE_TEXTS + exactly_at_threshold
    docs_df = make_documents(spark, texts).selectExpr(
        "*", "1 AS size", "2 AS node", "3 AS component_id"
    )
    result_df = near_duplicate_components(docs_df, similarity=similarity)
    assert (
        values(result_df)
        == brute_force_components(dict(enumerate(texts)), similarity)[0]
    )


def test_multiple_passes_without_broadcast_match_brute_force(
    spark, drifting, monkeypatch
):
    monkeypatch.setattr(jaccard, "_LEADER_GROWTH", 2)
    monkeypatch.setattr(linking, "BROADCAST_ROWS", 0)
    result_df = near_duplicate_components(make_documents(spark, drifting))
    assert values(result_df) == brute_force_components(dict(enumerate(drifting)))[0]


def test_finds_component_roots_across_edge_blocks(spark):
    edges_df = (
        spark.range(400).selectExpr("id AS a", "id + 2 AS b").orderBy(F.hash("a"))
    )
    with settings(spark, execution_arrow_maxRecordsPerBatch="50"):
        assert values(find_component_roots(edges_df, block_links=100)) == [
            (n, n % 2) for n in range(2, 402)
        ]


def test_finds_all_similar_pairs_of_distinct_sets(spark, drifting):
    edges_df, members_df = similar_pairs(make_documents(spark, drifting))
    sets = list(map(shingles, drifting))
    assert values(members_df) == [(n, sets.index(s)) for n, s in enumerate(sets)]
    _, expected = brute_force_components(
        {sets.index(s): drifting[sets.index(s)] for s in sets}
    )
    assert values(edges_df) == sorted(
        (*pair, similarity) for pair, similarity in expected.items()
    )


def test_large_groups_avoid_all_pairs_comparison(spark):
    original = random_text("original", 200)
    passage = random_text("passage", 60)
    variants = [
        original[: n % 200] + random_text(n, 1) + original[n % 200 + 1 :]
        for n in range(600)
    ]
    overlapping = [passage + random_text(-n, 16) for n in range(1, 601)]
    candidate_counts = []
    original_verify = jaccard._verify

    def verify_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    with patch.object(jaccard, "_verify", verify_spy):
        result_df = near_duplicate_components(
            make_documents(spark, list(map(" ".join, variants + overlapping)))
        )
    assert values(result_df, "component_id") == [0] * 600 + list(range(600, 1200))
    assert sum(candidate_counts) < 5 * 1200


def test_handles_duplicate_keys_and_empty_input(spark):
    first, second = (" ".join(random_text(seed, 40)) for seed in (1, 2))
    texts = [first, first, f"{first} more", second, second, None]
    result_df = near_duplicate_components(
        make_documents(spark, texts, doc_id=[4, 4, 3, 3, None, 1])
    )
    assert set(result_df.collect()) == {
        (4, 36, 3),
        (3, 37, 3),
        (3, 36, 3),
        (None, 36, 3),
        (1, 0, 1),
    }
    assert result_df.count() == 6
    assert near_duplicate_components(make_documents(spark, [])).collect() == []


def test_hamming_distance_never_exceeds_symmetric_difference(drifting):
    sketches = Sketches(shingle_sets(pa.array(drifting), 5), SimilarityConfig())
    bits = sketches.parity_bits()
    sets = list(map(shingles, drifting))
    set_indices = np.repeat(np.arange(len(sets)), np.diff(sketches.by_set))
    for a, b in combinations(range(len(bits)), 2):
        if sketches.bands[a] == sketches.bands[b]:
            distance = np.bitwise_count((bits[a] ^ bits[b]).view(np.uint64)).sum()
            assert distance <= len(sets[set_indices[a]] ^ sets[set_indices[b]])


def test_similar_sets_share_key_when_all_shingles_are_in_one_block():
    single_block_sets = Ragged(
        np.array([2, 4, 8, 2, 4, 8, 16], np.uint64), np.array([0, 3, 7])
    )
    keys = Sketches(single_block_sets, SimilarityConfig()).keys()
    assert set(keys[0]) & set(keys[1])
