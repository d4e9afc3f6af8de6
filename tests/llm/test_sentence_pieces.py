from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from hazeline.llm.arrays import Ragged
from hazeline.llm.plans import PIECE_MODEL, piece_round_trip
from hazeline.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from hazeline.llm.vocabularies import tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, make_documents


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(Path(tokenizer_path(PIECE_MODEL)).read_bytes())


@settings(max_examples=400)
@given(st.lists(st.text() | st.text(" \n▁-=.*aeint01é漢🙂", max_size=70), min_size=1))
def test_encode_matches_sentencepiece(codec, library, texts):
    assert codec.encode(pa.array(texts)).to_lists().to_pylist() == library.encode(texts)


def test_encode_matches_sentencepiece_on_full_vocabulary_and_repeated_spaces(
    codec, library
):
    texts = [
        f"\n{library.id_to_piece(piece_id)}"
        for piece_id in range(library.get_piece_size())
    ]
    texts += [
        f"a{' ' * count}{suffix}" for count in range(70) for suffix in ("", "the", "漢")
    ]
    assert codec.encode(pa.array(texts)).to_lists().to_pylist() == library.encode(texts)


@settings(max_examples=600)
@given(
    st.lists(
        st.integers(0, 31_999) | st.integers(0, 262) | st.sampled_from([1, 35, 28_705])
    )
)
def test_decode_matches_sentencepiece(codec, library, ids):
    row = Ragged(np.array(ids, np.int32), np.array([0, len(ids)]))
    assert codec.decode(row) == [library.decode(ids)]


def test_round_trip_handles_edge_case_rows(spark, library):
    path = tokenizer_path(PIECE_MODEL)
    docs = make_documents(spark, EDGE_CASE_TEXTS).selectExpr(
        "*", "1 AS IDS", "2 AS _0", "3 AS `a.b`"
    )
    rows = collect_by_id(decode_pieces(encode_pieces(docs, path), path))
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        ids = library.encode(text or "")
        assert rows[doc_id] == (doc_id, text, 2, 3, ids, library.decode(ids))
    assert encode_pieces(docs.limit(0), path).collect() == []


def test_decode_handles_null_and_out_of_range_ids(spark, library):
    ids_df = spark.sql(
        "FROM VALUES (NULL), (array(NULL)), (array(-5)), (array(32000)) AS t(ids)"
    )
    decoded = [
        row.decoded
        for row in decode_pieces(ids_df, tokenizer_path(PIECE_MODEL)).collect()
    ]
    assert decoded == ["", *[library.decode([library.unk_id()])] * 3]


def test_sample_digests_match_sentencepiece(spark, sample_dir, sample_texts, library):
    def build_expected_row(doc_id, ids):
        texts = ",".join(map(str, ids)), library.decode(ids)
        return doc_id, len(ids), *(sha256(text.encode()).hexdigest() for text in texts)

    expected = {
        n: build_expected_row(n, library.encode(text))
        for n, text in sample_texts.items()
    }
    assert collect_by_id(piece_round_trip(spark, sample_dir)) == expected
