import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from hazeline.llm.classifier import TrainingConfig, fit_quality_model, score_quality
from hazeline.llm.plans import quality_scores, read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
)
from tests.support import create_df, values

FAST_TRAINING = TrainingConfig(updates=1_000, shard_examples=30, hash_bits=16)


def make_labels(spark, rows):
    return create_df(spark, "doc_id bigint, quality int", rows)


def make_review(seed):
    """Build a review. Both classes use the same words, so only word order distinguishes them."""
    sentiment_words = ["bad", "not", "good"] if seed % 2 else ["good", "not", "bad"]
    return " ".join(random_text(seed, 4) + sentiment_words + random_text(-seed - 1, 4))


@pytest.fixture(scope="module")
def reviews(spark):
    docs_df = make_documents(spark, [make_review(seed) for seed in range(80)])
    return docs_df, make_labels(spark, [(seed, 1 - seed % 2) for seed in range(80)])


def test_held_out_accuracy(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "labels")
    rows = quality_scores(spark, sample_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.quality == label
        ]
        assert np.mean(is_correct) >= 0.94


def test_held_out_labels_do_not_affect_scores(spark, data_root, tmp_path):
    original_dir = str(data_root / "sf0.001")
    (tmp_path / "documents.parquet").symlink_to(f"{original_dir}/documents.parquet")
    flip_label_expr = (
        "IF(crc32(STRING(doc_id)) % 3 = 1, 1 - quality, quality) AS quality"
    )
    labels_df = read_table(spark, original_dir, "labels").selectExpr(
        "doc_id", flip_label_expr
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert values(quality_scores(spark, str(tmp_path))) == values(
        quality_scores(spark, original_dir)
    )


def test_learns_word_order_regardless_of_partitioning(reviews):
    docs_df, labels_df = reviews
    model = fit_quality_model(docs_df, labels_df, training=FAST_TRAINING)
    scores = model.scores(pa.array([make_review(seed) for seed in range(100, 140)]))
    assert (scores >= 0.5).tolist() == [True, False] * 20
    duplicated_df = docs_df.union(docs_df).repartition(5)
    retrained_model = fit_quality_model(
        duplicated_df, labels_df.repartition(3), training=FAST_TRAINING
    )
    assert (retrained_model.weights == model.weights).all()


def test_l1_penalty_keeps_only_informative_features(reviews):
    model = fit_quality_model(*reviews, training=replace(FAST_TRAINING, l1=1.0))
    assert np.count_nonzero(model.weights) < 12
    assert (
        model.scores(pa.array([make_review(100), make_review(101)])) >= 0.5
    ).tolist() == [True, False]


def test_handles_edge_case_rows(spark):
    docs_df = make_documents(spark, EDGE_CASE_TEXTS).selectExpr(
        "*", "'x' AS score", "1 AS key", "2 AS label"
    )
    label_rows = [
        (0, 0),
        (1, 1),
        (2, None),
        (5, 1),
        (5, 0),
        (6, 7),
        (14, 1),
        (99, 0),
        (None, 1),
    ]
    model = fit_quality_model(
        docs_df, make_labels(spark, label_rows), training=FAST_TRAINING
    )
    rows = collect_by_id(score_quality(docs_df, model))
    assert len(rows) == len(EDGE_CASE_TEXTS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in rows.values()
    )
    assert (
        rows[0].score == rows[1].score
        and rows[5].score == rows[6].score < 0.5 < rows[14].score
    )


def test_handles_empty_training_set(spark):
    model = fit_quality_model(make_documents(spark, []), make_labels(spark, [(1, 1)]))
    assert score_quality(make_documents(spark, ["any"]), model).collect() == [
        (0, "any", 0.5, 1)
    ]
    assert score_quality(make_documents(spark, []), model).isEmpty()
