from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeline.llm.arrays import CachedChunkEncoder, Ragged
from hazeline.llm.byte_bpe import ByteBpe
from hazeline.llm.plans import BYTE_BPE, line_token_counts
from hazeline.llm.token_counts import (
    count_section_tokens,
    field_sections,
    line_sections,
)
from hazeline.llm.vocabularies import tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, make_documents
from tests.support import values

FRAGMENTS = [*" \n\t \u0085 \x1c.,!'sa1é漢🙂", "the", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def codec():
    return ByteBpe(Path(tokenizer_path(BYTE_BPE)).read_bytes())


@settings(max_examples=600)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(codec, byte_bpe, texts):
    expected = [byte_bpe.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        codec.encode(Ragged.of_texts(pa.array(texts))).to_lists().to_pylist()
        == expected
    )


def test_chunk_cache_resets_when_full():
    cache_misses = []

    def encode(chunks):
        cache_misses.extend(chunks)
        return [chunk.encode("utf-32-le") for chunk in chunks]

    encoder = CachedChunkEncoder(encode, capacity=3)
    for text in ("aba", "bc", "ad", "a"):
        texts = Ragged.of_texts(pa.array([text]))
        assert encoder.encode(texts, texts.values > 0)[0].tolist() == list(
            text.encode()
        )
    assert cache_misses == list("abcda")


@pytest.mark.parametrize("rule", ["first", "last", "most"])
def test_tokens_crossing_section_boundaries_are_assigned_by_rule(spark, byte_bpe, rule):
    fields = [
        ("inter", "n", "ational"),
        ("wor", "", "ld 漢🙂"),
        ("t", "h", "e"),
        ("a ", None, "b"),
    ]
    prefixes, middles, suffixes = zip(*fields, strict=True)
    docs = make_documents(spark, prefixes, mid=middles, end=suffixes)
    sections = field_sections("text", "mid", "end", separator="")
    counts_df = count_section_tokens(docs, sections, tokenizer_path(BYTE_BPE), rule)

    expected = []
    for doc_id, parts in enumerate(fields):
        parts = [part for part in parts if part is not None]
        section_by_char = [section for section, part in enumerate(parts) for _ in part]
        tokens, crossing = Counter(), Counter()
        for start, end in byte_bpe.encode("".join(parts)).offsets:
            token_sections = section_by_char[start:end]
            majority = max(token_sections, key=token_sections.count)
            assigned_section = {
                "first": token_sections[0],
                "last": token_sections[-1],
                "most": majority,
            }[rule]
            tokens[assigned_section] += 1
            crossing[assigned_section] += token_sections[0] != token_sections[-1]
        expected += [
            (doc_id, n, tokens[n], crossing[n], tokens.total())
            for n in range(len(parts))
        ]
    assert (
        values(counts_df, "doc_id", "section", "n_tokens", "n_crossing", "doc_tokens")
        == expected
    )
    assert any(row[3] for row in expected)


def assert_token_counts_and_lines_match(counts_df, texts, byte_bpe):
    rows = counts_df.orderBy("doc_id", "section").collect()
    tokens = Counter()
    lines = {doc_id: [] for doc_id in texts}
    for row in rows:
        tokens[row.doc_id] += row.n_tokens
        lines[row.doc_id].append(
            (texts[row.doc_id] or "")[row.char_start : row.char_end]
        )
    for doc_id, text in texts.items():
        assert tokens[doc_id] == len(byte_bpe.encode(text or "").ids)
        assert lines[doc_id] and "".join(lines[doc_id]) == (text or "")
        assert not any("\n" in line[:-1] for line in lines[doc_id])


def test_line_token_counts_handle_edge_case_rows(spark, byte_bpe):
    docs = make_documents(spark, EDGE_CASE_TEXTS).selectExpr(
        "*", "'x' AS section", "'y' AS n_tokens"
    )
    counts_df = count_section_tokens(docs, line_sections(), tokenizer_path(BYTE_BPE))
    assert_token_counts_and_lines_match(
        counts_df, dict(enumerate(EDGE_CASE_TEXTS)), byte_bpe
    )
    assert count_section_tokens(
        docs.limit(0), line_sections(), tokenizer_path(BYTE_BPE)
    ).isEmpty()


def test_line_token_counts_on_sample(spark, sample_dir, sample_texts, byte_bpe):
    assert_token_counts_and_lines_match(
        line_token_counts(spark, sample_dir), sample_texts, byte_bpe
    )
