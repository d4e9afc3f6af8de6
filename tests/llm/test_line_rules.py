import random
import re
from collections import Counter

import pytest

from hazeline.llm import line_rules
from hazeline.llm.line_rules import QualityThresholds, apply_quality_rules
from hazeline.llm.plans import rule_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    uses_python_udf,
    split_words,
)
from tests.support import settings

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def assert_metrics_match(result_df, texts):
    rows = collect_by_id(result_df)
    actual = {
        doc_id: tuple(row[name] for name in METRIC_COLUMNS)
        for doc_id, row in rows.items()
    }
    assert actual == {
        doc_id: compute_expected_metrics(text) for doc_id, text in texts.items()
    }
    assert not any(row.kept and row.base_failed for row in rows.values())
    return rows


def body(seed, n_words=30):
    return " ".join(random_text(seed, n_words))


def test_computes_sample_metrics_without_python_udfs(spark, sample_dir, sample_texts):
    result_df = rule_verdicts(spark, sample_dir)
    rows = assert_metrics_match(result_df, sample_texts).values()
    kept_flags = [row.kept for row in rows if not row.base_failed]
    assert sum(kept_flags) > 0.98 * len(kept_flags) and not uses_python_udf(result_df)


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "#\n"], k=n)) for n in range(0, 120, 2)
    ]
    texts = EDGE_CASE_TEXTS + repetitive_texts
    conflicting_columns = (
        "1 AS kept",
        "2 AS host",
        "3 AS digest",
        "4 AS places",
        "STRING(NULL) AS source",
    )
    docs_df = make_documents(spark, texts).selectExpr("*", *conflicting_columns)
    rows = assert_metrics_match(apply_quality_rules(docs_df), dict(enumerate(texts)))
    assert (rows[0].host, rows[0].digest, rows[0].places, rows[0].clean_text) == (
        2,
        3,
        4,
        "",
    )
    assert apply_quality_rules(docs_df.union(docs_df)).count() == 2 * len(texts)
    assert apply_quality_rules(docs_df.limit(0)).isEmpty()


def test_removes_frequent_lines_per_host_and_rejects_low_content_documents(spark):
    notice = body("notice", 20)
    texts = [f"Page {n}  of THE site\n{body(n)}\n\n{notice}" for n in range(6)]
    texts += [f"{notice}\n{body(6, 15)}", f"page 70 of the site\n{body(7, 9)}", notice]
    rows = collect_by_id(
        apply_quality_rules(make_documents(spark, texts, source=["a"] * 8 + ["b"]))
    )
    assert [rows[n].clean_text for n in range(6)] == [f"{body(n)}\n" for n in range(6)]
    assert (rows[0].n_removed_lines, rows[0].n_removed_words) == (2, 25)
    assert [row.kept for _, row in sorted(rows.items())] == [True] * 6 + [
        False,
        False,
        True,
    ]
    assert rows[8].clean_text == notice


def test_line_removal_requires_both_thresholds_and_counts_duplicates_once(spark):
    texts = [body("copied")] * 40 + [
        f"{body(n)}\nrare line\nrare line" for n in range(5)
    ]
    texts += [f"{body(n)}\nshared line" for n in range(5, 11)]
    docs_df = make_documents(spark, texts, source=["a"] * len(texts))
    for line_share, expected_cleaned_ids in [(0.49, set(range(45, 51))), (0.5, set())]:
        rows = collect_by_id(
            apply_quality_rules(
                docs_df, limits=QualityThresholds(line_share=line_share)
            )
        )
        assert {
            n for n, row in rows.items() if row.clean_text != texts[n]
        } == expected_cleaned_ids
        assert all(row.kept for row in rows.values())


def test_line_frequency_threshold_does_not_scale_with_host_size(spark):
    notice = body("notice", 40)
    rare_line = body("rare", 5)
    texts = [f"{body(n)}\n{notice}" for n in range(6)]
    texts += [f"{body(n)}\n{rare_line}" for n in range(6, 11)] + [
        body(n) for n in range(11, 1000)
    ]
    rows = collect_by_id(
        apply_quality_rules(make_documents(spark, texts, source=["a"] * len(texts)))
    )
    cleaned_texts = {
        n: row.clean_text for n, row in rows.items() if row.clean_text != texts[n]
    }
    assert cleaned_texts == {n: body(n) for n in range(6)}
    assert {n for n, row in rows.items() if not row.kept} == set(range(6))


@pytest.mark.parametrize("broadcast_lines", [line_rules.BROADCAST_LINES, 0])
def test_line_removal_matches_brute_force_and_broadcast_avoids_shuffle(
    spark, monkeypatch, broadcast_lines
):
    def normalize_line(line):
        return tuple(split_words(re.sub("[0-9]+", "0", line.lower())))

    def perturb_line(line):
        spaced = line.replace(" ", rng.choice([" ", "\t", "  \f "])) + rng.choice(
            ["", " \r"]
        )
        return rng.choice([str.upper, str.lower])(
            spaced.replace("#", str(rng.randrange(99)))
        )

    rng, line_pool = random.Random(6), [
        "",
        " ",
        *(f"é {body(n, 1 + n % 4)} #" for n in range(70)),
    ]
    texts = [
        "\n".join(map(perturb_line, rng.choices(line_pool, k=n % 14)))
        for n in range(200)
    ]
    hosts = rng.choices(["a", "a", "b", None], k=len(texts))
    distinct_docs = set(zip(hosts, texts, strict=True))
    doc_freq = Counter(
        (h, n)
        for h, text in distinct_docs
        for n in set(map(normalize_line, text.split("\n")))
        if n
    )

    monkeypatch.setattr(line_rules, "BROADCAST_LINES", broadcast_lines)
    docs_df = make_documents(spark, texts, source=hosts).selectExpr(
        "*", "1 lines", "2 gone", "3 buckets"
    )
    with settings(spark, autoBroadcastJoinThreshold="-1"):
        result_df = apply_quality_rules(docs_df)
        rows = collect_by_id(result_df)
        plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert ("hashpartitioning" in plan) == (broadcast_lines == 0)
    assert sum(row.n_removed_lines for row in rows.values()) > 100
    for doc_id, (host, text) in enumerate(zip(hosts, texts, strict=True)):
        expected = "\n".join(
            line
            for line in text.split("\n")
            if doc_freq[host, normalize_line(line)] <= 5
        )
        assert rows[doc_id].clean_text == expected
        assert rows[doc_id].n_removed_words == len(split_words(text)) - len(
            split_words(expected)
        )
