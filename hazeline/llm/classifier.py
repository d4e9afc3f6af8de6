"""A quality classifier: logistic regression on hashed word n-grams, fitted by FTRL-Proximal.

The updates follow McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
Each word contributes both lexical and word-shape features, so that signals such as all caps, stray
punctuation and repeated words generalise to words and languages not seen in training.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from hazeline.functions.sql_text import identifier
from hazeline.llm.arrays import Ragged, TokenizedTexts, build_byte_mask, mix_hashes
from hazeline.llm.batches import ship_library, with_arrow_columns
from hazeline.llm.expressions import text_or_empty

_PUNCTUATION = build_byte_mask(byte for byte in range(128) if not chr(byte).isalnum())
_CASES = (pc.utf8_is_lower, pc.utf8_is_upper, pc.utf8_is_title)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the quality model."""

    # Maximum number of labelled rows to use, sampled by lowest key hash.
    max_examples: int = 20_000
    # Approximate number of examples per shard. Weights are averaged across shards.
    shard_examples: int = 2_500
    # Minimum number of updates per shard. Each shard runs enough epochs to reach it.
    updates: int = 15_000
    hash_bits: int = 20
    longest_ngram: int = 2
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.001
    l2: float = 0.001


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight per hash bucket, followed by the intercept."""

    weights: np.ndarray
    longest_ngram: int

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        totals = np.zeros(len(texts))
        ngrams = _hash_ngrams(texts, self.longest_ngram, len(self.weights) - 1)
        for buckets in ngrams:
            totals += np.bincount(
                buckets.owners, self.weights[buckets.values], len(texts)
            )
        return _sigmoid(totals / np.maximum(ngrams[0].lengths, 1) + self.weights[-1])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Fit a model on the full text of the `docs` labelled 0 or 1 in `labels`, joined on `key`.

    Other labels, including null, are ignored, and conflicting labels resolve to 0. Only one row
    per key is used. Null text is treated as empty. With no training examples, all weights are 0
    and every score is 0.5. The model does not depend on how the inputs are partitioned.
    """
    ship_library(docs.sparkSession)
    key_col = col(identifier(key)).alias("key")
    sample = (
        labels.select(key_col, col(identifier(label)).cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("key")
        .agg(F.min("label").alias("label"))
        .join(docs.select(key_col).distinct(), "key", "left_semi")
        .orderBy(xxhash64("key"), "key")
        .limit(training.max_examples)
        .toArrow()
    )
    weights = np.zeros(2**training.hash_bits + 1)
    n_shards = -(-len(sample) // training.shard_examples)
    if not n_shards:
        return QualityModel(weights, training.longest_ngram)

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("number")
        coefs = _fit_ftrl(shard["text"], shard["label"].to_numpy(), training)
        return pa.table({"bucket": np.flatnonzero(coefs), "weight": coefs[coefs != 0]})

    indexed = sample.append_column("number", pa.array(np.arange(len(sample))))
    mean_weights = (
        docs.select(key_col, text_or_empty(text).alias("text"))
        .join(broadcast(docs.sparkSession.createDataFrame(indexed)), "key")
        .groupBy("number", "label")
        .agg(F.min("text").alias("text"))
        .groupBy(col("number") % n_shards)
        .applyInArrow(fit_shard, "bucket long, weight double")
        .groupBy("bucket")
        # Sum as decimals so that the result does not depend on summation order.
        .agg((F.sum(col("weight").cast("decimal(28, 12)")).cast("double") / n_shards))
        .toArrow()
    )
    weights[mean_weights[0].to_numpy()] = mean_weights[1].to_numpy()
    return QualityModel(weights, training.longest_ngram)


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add `score` (the probability of label 1) and `predicted` (1 if `score` >= 0.5, else 0).

    The full text is the only model input. Null or empty text is scored by the intercept alone.
    Existing columns with these names are replaced. Duplicate rows are kept; empty input stays empty.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> list:
        scores = broadcast_model.value.scores(texts)
        return [scores, (scores >= 0.5).astype(np.int32)]

    return with_arrow_columns(
        docs, text_or_empty(text), score_batch, "score double, predicted int"
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


def _hash_word_shapes(words: TokenizedTexts) -> np.ndarray:
    """Hash each word's case, surrounding punctuation, and whether it repeats the previous word."""
    vocab = Ragged.of_texts(words.vocabulary)
    shapes = np.ones(len(vocab), np.uint64)
    for edge_bytes in (
        vocab.values[vocab.bounds[:-1]],
        vocab.values[vocab.bounds[1:] - 1],
    ):
        shapes = shapes << 8 | edge_bytes * _PUNCTUATION[edge_bytes]
    for has_case in _CASES:
        shapes = shapes << 1 | has_case(words.vocabulary).to_numpy(zero_copy_only=False)
    codes = words.codes.values
    is_repeat = np.diff(codes, prepend=-1, append=-1) == 0
    is_repeat[words.codes.bounds] = False
    return mix_hashes(shapes[codes] << 1 | is_repeat[:-1])


def _hash_ngrams(texts: pa.Array, max_n: int, n_buckets: int) -> list[Ragged]:
    """Return each text's n-gram hash buckets for each n, first for words and then for word shapes."""
    words = TokenizedTexts.of(Ragged.of_texts(texts))
    bounds = words.codes.bounds
    remaining_words = (
        np.repeat(bounds[1:], words.codes.lengths) - np.arange(bounds[-1]) - 1
    )
    ngrams = []
    for hashes in (words.hashes().values, _hash_word_shapes(words)):
        ngram_hashes = np.zeros_like(hashes)
        for offset in range(max_n):
            ngram_hashes = mix_hashes(ngram_hashes + np.roll(hashes, -offset))
            bucketed = Ragged((ngram_hashes & n_buckets - 1).astype(np.int32), bounds)
            ngrams.append(
                bucketed.keep(remaining_words >= offset) if offset else bucketed
            )
    return ngrams


def _build_sparse_features(
    texts: pa.ChunkedArray, training: TrainingConfig
) -> list[tuple[np.ndarray, ...]]:
    """Return (buckets, values) per text: n-gram counts divided by word count, plus the intercept."""
    features, n_buckets = [], 2**training.hash_bits
    for start in range(0, len(texts), 100):
        batch = texts[start : start + 100].combine_chunks()
        ngrams = _hash_ngrams(batch, training.longest_ngram, n_buckets)
        for row, n_words in enumerate(ngrams[0].lengths):
            unique = np.unique_counts(
                np.concatenate([buckets[row] for buckets in ngrams])
            )
            values = np.append(unique.counts / max(n_words, 1), 1).astype(np.float32)
            features.append((np.append(unique.values, np.int32(n_buckets)), values))
    return features


def _fit_ftrl(
    texts: pa.ChunkedArray, labels: np.ndarray, training: TrainingConfig
) -> np.ndarray:
    features = _build_sparse_features(texts, training)
    z, n = np.zeros((2, 2**training.hash_bits + 1))

    def compute_weights(z_i: np.ndarray, n_i: np.ndarray) -> np.ndarray:
        thresholded = np.sign(z_i) * np.maximum(np.abs(z_i) - training.l1, 0)
        return -thresholded / (
            (training.beta + np.sqrt(n_i)) / training.alpha + training.l2
        )

    rng = np.random.default_rng(0)
    for _ in range(-(-training.updates // len(features))):
        for example in rng.permutation(len(features)):
            buckets, values = features[example]
            z_i, n_i = z[buckets], n[buckets]
            weights = compute_weights(z_i, n_i)
            gradient = (_sigmoid((weights * values).sum()) - labels[example]) * values
            n[buckets] = updated_n_i = n_i + gradient**2
            sigma = (np.sqrt(updated_n_i) - np.sqrt(n_i)) / training.alpha
            z[buckets] = z_i + gradient - sigma * weights
    return compute_weights(z, n)
