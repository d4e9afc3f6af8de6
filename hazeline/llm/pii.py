"""Detect and redact personally identifiable information (PII).

Regular expressions detect e-mail addresses, IP addresses, card and phone numbers. A skip-chain
conditional random field (CRF) adds context-dependent entities: names, account numbers and secrets.
If a text contains "Dr. Okafor", its other mentions of "Okafor" are tagged too, at any distance.
"""

import re
from collections.abc import Sequence
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from hazeline.llm.batches import with_arrow_columns
from hazeline.llm.expressions import text_or_empty
from hazeline.llm.pii_examples import generate_synthetic_examples
from hazeline.llm.pii_mentions import NUM_FEATURES, LABELS, Mentions
from hazeline.llm.pii_patterns import (
    PATTERNS,
    PREFILTER_PATTERN,
    Span,
    find_pattern_spans,
)
from hazeline.llm.skip_chain import SkipChainCrf

PII_KINDS = (*PATTERNS, *LABELS[1:])

_SPANS_SCHEMA = "spans array<struct<kind string, start long, end long>>"
# A secret may contain punctuation and therefore extend past the tagged token.
_SECRET_SUFFIX_PATTERN = re.compile(r"""(?:[^\s"',;]*[^\s"',;.])?""")


def find_personal_data(
    docs: DataFrame, text: str = "text", tagger: SkipChainCrf | None = None
) -> DataFrame:
    """Add `spans`: `(kind, start, end)` in code points, ordered by `PII_KINDS` and then by start.

    Regex spans are always included, and spans of different kinds may overlap. Tagger spans are
    added unless already covered. Null or empty text has no spans. Rows are tagged independently, so
    duplicates are preserved. An existing `spans` column is replaced. Empty input gives empty output.
    """
    tagger = tagger or default_tagger()
    return with_arrow_columns(
        docs, text_or_empty(text), lambda texts: [tag(texts, tagger)], _SPANS_SCHEMA
    )


def redact_personal_data(
    docs: DataFrame, text: str = "text", tagger: SkipChainCrf | None = None
) -> DataFrame:
    """Add `spans` as in `find_personal_data`, and `redacted`: the text with `[KIND]` for each span.

    Overlapping spans are merged and take the kind of the first. Null text is redacted to an empty
    string. An existing `redacted` column is replaced.
    """
    tagger = tagger or default_tagger()

    def redact_batch(texts: pa.Array) -> list:
        spans = tag(texts, tagger)
        return [spans, list(map(_redact_spans, texts.to_pylist(), spans))]

    return with_arrow_columns(
        docs, text_or_empty(text), redact_batch, f"{_SPANS_SCHEMA}, redacted string"
    )


def fit_tagger(annotated_df: DataFrame, max_examples: int = 2_000) -> SkipChainCrf:
    """Fit a tagger on `text` and `spans`, sampling the `max_examples` rows with the lowest hash."""
    examples_df = annotated_df.select(text_or_empty("text").alias("text"), "spans")
    sample = (
        examples_df.orderBy(xxhash64("text", "spans")).limit(max_examples).collect()
    )
    return _fit_crf([(text, spans or []) for text, spans in sample])


@cache
def default_tagger() -> SkipChainCrf:
    """Return a tagger fitted on synthetic texts. It uses cues and word shapes, not a name list."""
    return _fit_crf(generate_synthetic_examples())


def tag(texts: pa.Array, tagger: SkipChainCrf) -> list[list[Span]]:
    """Return the PII spans of each text, combining regex matches and tagger predictions."""
    candidate_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    spans = [
        find_pattern_spans(texts[row].as_py()) if is_candidate else []
        for row, is_candidate in enumerate(candidate_mask)
    ]

    mentions, predictions_by_row = Mentions(texts), {}
    for row, span in mentions.spans(tagger.decode(mentions.graph)):
        predictions_by_row.setdefault(row, []).append(span)
    for row, predicted_spans in predictions_by_row.items():
        spans[row] += _filter_new_spans(texts[row].as_py(), predicted_spans, spans[row])
    return spans


def _fit_crf(examples: Sequence[tuple[str, Sequence[Span]]]) -> SkipChainCrf:
    mentions = Mentions(pa.array([text for text, _ in examples], pa.large_string()))
    labels = mentions.labels([spans for _, spans in examples])
    return SkipChainCrf.fit(mentions.graph, labels, (NUM_FEATURES, len(LABELS)))


def _filter_new_spans(
    text: str, predicted_spans: list[Span], existing_spans: list[Span]
) -> list[Span]:
    """Return the predicted spans that are not already fully covered, sorted by kind."""
    covered, new_spans = bytearray(len(text)), []
    for _, start, end in existing_spans:
        covered[start:end] = b"\1" * (end - start)
    for kind, start, end in predicted_spans:
        if 0 in covered[start:end]:
            end = (
                _SECRET_SUFFIX_PATTERN.match(text, end).end()
                if kind == "secret"
                else end
            )
            covered[start:end] = b"\1" * (end - start)
            new_spans.append((kind, start, end))
    return sorted(new_spans, key=lambda span: PII_KINDS.index(span[0]))


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
