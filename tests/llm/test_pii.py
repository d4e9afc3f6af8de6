"""All names, addresses, numbers and credentials in these tests are synthetic."""

import re
from dataclasses import replace
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeline.llm import pii
from hazeline.llm.pii_examples import generate_synthetic_examples
from hazeline.llm.pii_patterns import PATTERNS, find_pattern_spans
from hazeline.llm.plans import personal_data
from hazeline.llm.skip_chain import TokenGraph, SkipChainCrf
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.+-_( a0é",
    "1.2",
    "256",
    "0255",
    "a@b.c",
    "4111",
    "4111 1111 1111 1111",
    "+1 555",
]


def find_reference_spans(text):
    def is_valid_match(kind, matched_text):
        digits = [int(digit) for digit in reversed(re.findall("[0-9]", matched_text))]
        luhn = sum(
            int(c)
            for position, digit in enumerate(digits)
            for c in str(digit << position % 2)
        )
        return (
            kind == "email"
            or kind == "ip"
            and max(map(int, matched_text.split("."))) <= 255
            or kind == "card"
            and 13 <= len(digits) <= 19
            and luhn % 10 == 0
            or kind == "phone"
            and 9 <= len(digits) <= 15
        )

    matches = (
        (kind, m)
        for kind, p in REFERENCE_PATTERNS.items()
        for m in re.finditer(p, text)
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]


def extract_pii_matches(text, tagger=None):
    (spans,) = pii.tag(pa.array([text]), tagger or pii.default_tagger())
    return [(kind, text[start:end]) for kind, start, end in spans]


@settings(max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == find_reference_spans(text)


@settings(max_examples=150)
@given(
    st.lists(
        st.text() | st.sampled_from(["Dr.", "Ngata", "token", "a1b2c3"]), min_size=1
    )
)
def test_batch_tagging_matches_per_text_tagging(texts):
    expected = [pii.tag(pa.array([text]), pii.default_tagger())[0] for text in texts]
    assert pii.tag(pa.array(texts), pii.default_tagger()) == expected


def test_detects_only_patterns_and_secrets_in_sample(spark, sample_dir, sample_texts):
    rows = collect_by_id(personal_data(spark, sample_dir))
    for doc_id, text in sample_texts.items():
        spans = find_reference_spans(text)
        pattern_spans = [":".join(map(str, span)) for span in spans]
        secret_spans = [
            "secret:%d:%d" % m.span(1) for m in re.finditer(r'token = "(\w+)"', text)
        ]
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        digest = sha256(",".join(pattern_spans).encode()).hexdigest()
        assert rows[doc_id] == (
            doc_id,
            *counts,
            digest,
            ",".join(pattern_spans + secret_spans),
        )


def test_skip_edges_propagate_name_label_to_distant_mentions():
    filler = " ".join(random_text(1, 500))
    text = f"Okafor came to Lisbon. {filler} we met Dr. Ifeoma Okafor there {filler} says Okafor."
    assert extract_pii_matches(text) == [
        ("name", "Okafor"),
        ("name", "Ifeoma Okafor"),
        ("name", "Okafor"),
    ]
    assert extract_pii_matches(text.replace("Dr. ", "")) == []
    tagger = pii.default_tagger()
    linear_chain_tagger = replace(tagger, pairwise=tagger.pairwise * [[[1]], [[0]]])
    assert ("name", "Okafor") not in extract_pii_matches(text, linear_chain_tagger)


@pytest.mark.parametrize("before, after", [(0, 100), (100, 0), (3000, 3000)])
@pytest.mark.parametrize(
    "kind, cue, value",
    [
        ("name", "Dr. ", "Okafor"),
        ("account", "account ", "48210937"),
        ("secret", "pwd=", "k9Zq2x"),
    ],
)
def test_single_context_cue_labels_all_mentions(kind, cue, value, before, after):
    uncued_sentence = f"then {value} came up. "
    text = f"{uncued_sentence * before}we saw {cue}{value} over there. {uncued_sentence * after}"
    assert extract_pii_matches(text) == [(kind, value)] * (before + 1 + after)
    assert extract_pii_matches(text.replace(cue, "")) == []


def test_distant_mention_span_covers_full_name():
    text = (
        f"we met Dr. Okafor there. {'then Okafor left. ' * 100}so says Ifeoma Okafor."
    )
    assert extract_pii_matches(text)[-1] == ("name", "Ifeoma Okafor")


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Liebe Zoë Müller, wie geht es", [("name", "Zoë Müller")]),
        ("my name is Tomas Lindqvist and so on", [("name", "Tomas Lindqvist")]),
        (
            "use account number 48210937 for it, 48210937 only",
            [("account", "48210937")] * 2,
        ),
        ("set api_key=k9Zq2-x/Lm+7 first", [("secret", "k9Zq2-x/Lm+7")]),
        ("The Apache License, Version 2.0 applies. " * 30, []),
        ("4821093711223345 7730019284756102 1999 2000 2001 and " * 20, []),
        ("A Long Heading With Every Word In Title Case, again. " * 20, []),
        ("a token gesture, a secret garden, a name for 48210937 stars", []),
    ],
    ids=range(8),
)
def test_detection_depends_on_context(text, expected):
    assert extract_pii_matches(text) == expected


def test_precision_and_recall_on_held_out_examples():
    texts, expected = zip(*generate_synthetic_examples(200, seed=1), strict=True)
    predicted = pii.tag(pa.array(texts), pii.default_tagger())
    predicted, expected = (
        {
            (row, span)
            for row, spans in enumerate(batch)
            for span in spans
            if span[0] not in PATTERNS
        }
        for batch in (predicted, expected)
    )
    assert len(predicted & expected) >= 0.97 * len(predicted) and len(
        predicted & expected
    ) >= 0.93 * len(expected)


def test_loopy_belief_propagation_approximates_exact_inference():
    rng = np.random.default_rng(6)
    model = SkipChainCrf(
        rng.normal([0, 5, 5], 1, (4, 3)), rng.normal(0, 0.6, (2, 3, 3))
    )
    features = np.arange(4)[:, None]
    edges = np.array([[0, 1, 2], [1, 2, 3]]), np.array([[0], [3]])
    unary_probs = model.marginals(
        TokenGraph(features, (edges[0][:, :0], edges[1][:, :0]))
    )
    exact = np.zeros((4, 3))
    for labels in map(np.array, product(range(3), repeat=4)):
        pairwise_score = sum(
            model.pairwise[kind][*labels[nodes]].sum()
            for kind, nodes in enumerate(edges)
        )
        exact[range(4), labels] += unary_probs[range(4), labels].prod() * np.exp(
            pairwise_score
        )
    approximate = model.marginals(TokenGraph(features, edges))
    assert approximate == pytest.approx(exact / exact[0].sum(), abs=0.01)


def test_fits_tagger_from_annotated_dataframe(spark):
    rows = [
        (f"we saw {name.title()} there", [("name", 7, 13)])
        for name in random_text(2, 40)
    ]
    schema = "text string, spans array<struct<kind string, start long, end long>>"
    tagger = pii.fit_tagger(spark.createDataFrame([*rows, (None, None)], schema))
    assert extract_pii_matches("they like Kim a lot", tagger) == [("name", "Kim")]


def test_redaction_handles_edge_cases_and_overlapping_spans(spark):
    redactions = {
        "🙂 Mrs. Ngata, kim@mail.example or 10.0.0.1": "🙂 Mrs. [NAME], [EMAIL] or [IP]",
        "call +1 10.20.30.40 now": "call [PHONE] now",
        "7" * 100_000 + "@": "7" * 100_000 + "@",
    }
    docs = make_documents(spark, [*EDGE_CASE_TEXTS, *redactions]).selectExpr(
        "*", "1 AS spans", "2 AS redacted"
    )
    rows = pii.redact_personal_data(docs).orderBy("doc_id").collect()
    assert [row.redacted for row in rows] == [
        *(t or "" for t in EDGE_CASE_TEXTS),
        *redactions.values(),
    ]
    assert pii.find_personal_data(docs.limit(0)).isEmpty()
