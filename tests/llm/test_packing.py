import random
import struct
import zlib
from collections import Counter
from itertools import product
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeline.llm import packing
from hazeline.llm.plans import BYTE_BPE, packed_pieces
from hazeline.llm.vocabularies import tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, make_documents

LENGTH_HISTOGRAMS = st.dictionaries(st.integers(1, 30), st.integers(1, 4), max_size=5)


def as_bytes(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def sequence_lengths(pieces):
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert lengths.keys() == set(range(len(lengths)))
    return lengths


def assert_each_id_is_in_one_piece(pieces, texts, tokenizer):
    ids_by_doc = {
        doc_id: [*tokenizer.encode(text).ids, 0] for doc_id, text in texts.items()
    }
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            token_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            as_bytes(token_ids[piece.start :][: piece.length])
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }


def make_text_with_token_count(n_tokens, seed):
    """Build a text of single-token words that encodes to `n_tokens` tokens, including EOS."""
    return "".join(
        random.Random(seed).choices([" one", " two", " red", " sun"], k=n_tokens - 1)
    )


def first_fit_decreasing(lengths):
    free_capacity = []
    for length in sorted(lengths, reverse=True):
        if max(free_capacity, default=0) < length:
            free_capacity.append(1024)
        free_capacity[
            next(n for n, capacity in enumerate(free_capacity) if capacity >= length)
        ] -= length
    return len(free_capacity)


@settings(max_examples=200)
@given(LENGTH_HISTOGRAMS, st.integers(0, 60))
def test_best_fit_subset_minimizes_unused_capacity(histogram, capacity):
    subset_sums = map(
        sum,
        product(*(range(0, length * n + 1, length) for length, n in histogram.items())),
    )
    subset = packing.find_best_fit_subset(histogram, capacity)
    assert subset <= Counter(histogram)
    assert sum(subset.elements()) == max(
        total for total in subset_sums if total <= capacity
    )


@settings(max_examples=100)
@given(LENGTH_HISTOGRAMS)
def test_patterns_cover_length_histogram_exactly(histogram):
    packed_counts = Counter()
    for pattern, repeats in packing.plan_patterns(histogram, 30):
        assert sum(pattern.elements()) <= 30
        packed_counts += Counter(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == Counter(histogram)


def test_pattern_count_is_bounded_for_large_corpus():
    histogram = {length: 10**11 // (length + 40) for length in range(1, 1025)}
    assert len(list(packing.plan_patterns(histogram, 1024))) < 3000


def test_packs_all_sample_tokens_with_low_padding(
    spark, sample_dir, sample_texts, byte_bpe
):
    pieces = packed_pieces(spark, sample_dir).collect()
    assert_each_id_is_in_one_piece(pieces, sample_texts, byte_bpe)
    lengths = sequence_lengths(pieces)
    assert max(lengths.values()) <= 1024 and lengths.total() > 0.995 * 1024 * len(
        lengths
    )
    assert len(lengths) <= first_fit_decreasing(piece.length for piece in pieces)


@pytest.mark.parametrize("max_padding, sequences", [(0, 30), (0.2, 36), (1, 50)])
def test_splits_pieces_as_needed_to_meet_max_padding(
    spark, byte_bpe, max_padding, sequences
):
    texts = {
        doc_id: make_text_with_token_count(600, str(doc_id))
        for doc_id in [None, *range(49)]
    }
    docs_df = make_documents(spark, list(texts.values()), doc_id=list(texts))
    pieces = packing.pack_layout(
        docs_df, tokenizer_path(BYTE_BPE), max_padding=max_padding
    ).collect()
    assert_each_id_is_in_one_piece(pieces, texts, byte_bpe)
    lengths = sequence_lengths(pieces)
    assert len(lengths) == sequences and max(lengths.values()) <= 1024
    assert len(pieces) - len(texts) <= list(lengths.values()).count(1024)


def test_layout_matches_placed_pieces_for_duplicate_rows_and_keys(spark):
    docs_df = make_documents(
        spark,
        [make_text_with_token_count(700, n % 3) for n in range(12)],
        doc_id=[7] * 12,
    )
    layout_df = packing.pack_layout(docs_df, tokenizer_path(BYTE_BPE))
    placed_df = packing.place_pieces(
        packing.tokenize_into_pieces(docs_df, tokenizer_path(BYTE_BPE))
    )
    expected_df = placed_df.selectExpr("*", "crc32(ids) AS ids_crc32").select(
        layout_df.columns
    )
    assert sorted(layout_df.collect()) == sorted(expected_df.collect())
    assert len(sequence_lengths(layout_df.collect())) == 9


def test_edge_case_rows_round_trip_through_sequences(spark, byte_bpe):
    docs_df = make_documents(spark, EDGE_CASE_TEXTS).selectExpr(
        "*", "1 AS pieces", "2 AS length"
    )
    pieces_df = packing.tokenize_into_pieces(
        docs_df, tokenizer_path(BYTE_BPE), capacity=48
    )
    placed_df = packing.place_pieces(
        pieces_df.selectExpr("*", "7 AS rank", "8 AS offset"), 48
    )
    sequences = collect_by_id(
        packing.assemble_sequences(placed_df, 48, pad_id=9), "sequence_id"
    )

    actual = dict.fromkeys(range(len(EDGE_CASE_TEXTS)), b"")
    for piece in placed_df.orderBy("start").collect():
        ids = sequences[piece.sequence_id].ids
        actual[piece.doc_id] += ids[4 * piece.offset :][: 4 * piece.length]
        assert piece.rank == 7
    assert list(actual.values()) == [
        as_bytes([*byte_bpe.encode(t or "").ids, 0]) for t in EDGE_CASE_TEXTS
    ]
    for _, n_tokens, ids, _ in sequences.values():
        assert ids[4 * n_tokens :] == as_bytes(
            [9] * (48 - n_tokens) * (n_tokens.bit_count() > 1)
        )


@pytest.mark.parametrize("doc_ids", [[], [5, 5, None]])
def test_handles_empty_input_and_duplicate_rows(spark, doc_ids):
    docs_df = make_documents(spark, ["one two"] * len(doc_ids), doc_id=doc_ids)
    pieces = packing.place_pieces(
        packing.tokenize_into_pieces(docs_df, tokenizer_path(BYTE_BPE))
    ).collect()
    assert sequence_lengths(pieces).total() == 3 * len(doc_ids)


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 to 8"):
        packing.place_pieces(
            spark.sql("SELECT 1 doc_id, 0 start, 9 length"), capacity=8
        )


def test_place_pieces_materializes_token_ids_once(spark, tmp_path):
    rows = [(n, 0, 1024, random.Random(n).randbytes(4096)) for n in range(200)]
    pieces_df = spark.createDataFrame(
        rows, "doc_id long, start long, length long, ids binary"
    )
    scratch_dirs = (str(tmp_path / str(n)) for n in range(10))
    with patch("hazeline.session.new_scratch_folder", side_effect=scratch_dirs):
        placed_df = packing.place_pieces(pieces_df)
    assert sorted(placed_df.select(pieces_df.columns).collect()) == rows
    bytes_written = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert 1 <= bytes_written / (200 * 4096) < 1.5
