"""Pack documents into training sequences using the minimum bin slack heuristic.

Each sequence takes the longest remaining piece, then the lengths that best fill the remaining
space, found by subset sum on a bitset (Gupta and Ho, 1999; Fleszar and Hindi, 2002). Pieces of equal
length are interchangeable, so the plan needs only a histogram of lengths, and its size depends on
the capacity rather than the corpus.

Documents longer than a sequence are split. Some length distributions pack poorly under any plan,
such as when all pieces are just over half a sequence. In that case, the pieces of the least-filled
sequences are concatenated instead, at the cost of one extra split per sequence they fill.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    substring,
    when,
)

from hazeline.functions.sql_text import identifier
from hazeline.llm.arrays import Ragged, lengths_to_offsets, build_struct_lists
from hazeline.llm.batches import with_arrow_columns
from hazeline.llm.byte_bpe import ByteBpe
from hazeline.llm.expressions import text_or_empty
from hazeline.llm.linking import materialize_lookup
from hazeline.llm.vocabularies import BroadcastTokenizer
from hazeline.operators.joins import lookup_join
from hazeline.operators.numbering import with_row_number
from hazeline.session import materialize

CAPACITY = 1024
# Padding allowed before splitting further, as a fraction of all tokens. Excludes the last sequence.
MAX_PADDING = 0.002

_PIECE_SCHEMA = "start long, length long, ids binary, doc_tokens long"
_SLOT_COLUMNS = ("length", "first_rank", "pieces", "per_repeat", "first_position")

# The piece count per length in a sequence, and the number of sequences that use this pattern.
PackingPattern = tuple[Counter[int], int]


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    end_id: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split into pieces of at most `capacity` tokens.

    If a document must be split anyway, its remainder is halved, because short pieces fill gaps.
    Each piece has `doc_id`, `start` (token offset in the document), `length`, `ids` (little-endian
    32-bit integers) and `doc_tokens`. Null or empty text yields only `end_id`. Duplicate rows are
    treated as separate documents, null keys are preserved, and other columns are dropped.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path, ByteBpe)

    def tokenize_batch(texts: pa.Array) -> list:
        ids = tokenizer.get().encode(Ragged.of_texts(texts))
        ids_with_eos = np.insert(ids.values, ids.bounds[1:], end_id)
        token_counts = ids.lengths + 1
        lengths = [
            _piece_lengths(n_tokens, capacity) for n_tokens in token_counts.tolist()
        ]
        doc_offsets = lengths_to_offsets(list(map(len, lengths)))
        length = np.concatenate(lengths)
        doc_tokens = np.repeat(token_counts, np.diff(doc_offsets))
        start = lengths_to_offsets(length)[:-1] - np.repeat(
            lengths_to_offsets(token_counts)[:-1], np.diff(doc_offsets)
        )
        binary_ids = Ragged(
            ids_with_eos.astype("<u4"), lengths_to_offsets(length)
        ).to_binary()
        fields = {
            "start": start,
            "length": length,
            "ids": binary_ids,
            "doc_tokens": doc_tokens,
        }
        return [build_struct_lists(doc_offsets, **fields)]

    schema = f"pieces array<struct<{_PIECE_SCHEMA}>>"
    doc_id = col(identifier(key)).alias("doc_id")
    pieces = with_arrow_columns(
        docs, text_or_empty(text), tokenize_batch, schema, keep=[doc_id]
    )
    return pieces.select("doc_id", inline("pieces"))


def _piece_lengths(n_tokens: int, capacity: int) -> list[int]:
    n_full, remainder = divmod(n_tokens, capacity)
    tail_lengths = (
        (remainder - remainder // 2, remainder // 2) if n_full else (remainder,)
    )
    return [capacity] * n_full + [length for length in tail_lengths if length]


def place_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, max_padding: float = MAX_PADDING
) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and `offset`, with no gaps between pieces.

    A piece that is split to satisfy `max_padding` yields two rows, each with its own `start`,
    `length` and `ids` (if that column exists). With a `max_padding` of 1, no piece is split.

    Other columns pass through. Pieces of equal length are placed in `doc_id` and `start` order.
    Existing `sequence_id` and `offset` columns are replaced. Empty input gives empty output.
    """
    pieces = pieces.drop("sequence_id", "offset")
    piece_no = monotonically_increasing_id().alias("piece_no")
    materialized_df = materialize(pieces.select(piece_no, struct("*").alias("piece")))
    keys_df = materialized_df.select(
        "piece.length", "piece.doc_id", "piece.start", "piece_no"
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(keys_df.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(f"Pieces must be 1 to {capacity} ids long.")

    # Ranking materializes its sorted input, so rank only the keys and join the token IDs later.
    ranked_df = with_row_number(keys_df, "rank", keys_df.columns)
    patterns = _enforce_padding_limit(
        list(plan_patterns(length_counts, capacity)), capacity, max_padding
    )
    slots = np.array(list(_slots(length_counts, patterns, capacity)), np.int64).reshape(
        -1, len(_SLOT_COLUMNS)
    )
    plan_df = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(_SLOT_COLUMNS, slots.T, strict=True)))
    )
    position_sql = f"first_position + turn DIV per_repeat * {capacity} + turn % per_repeat * length"
    segments_df = (
        ranked_df.join(broadcast(plan_df), "length")
        .withColumn("turn", expr("rank - first_rank"))
        .filter("turn >= 0 AND turn < pieces")
        .select("piece_no", "length", expr(position_sql).alias("position"))
        .join(materialized_df, "piece_no")
        .withColumn("head", expr(f"least(length, {capacity} - position % {capacity})"))
        .selectExpr(
            "piece",
            "position",
            "stack(2, 0L, head, head, length - head) AS (skip, take)",
        )
        .filter("take > 0")
    )
    updated_cols = {
        "start": expr("piece.start + skip"),
        "length": col("take"),
        "ids": _slice_token_ids("piece.ids", col("skip"), col("take")),
    }
    return segments_df.select(
        *(
            updated_cols.get(name, col("piece")[name]).alias(name)
            for name in pieces.columns
        ),
        expr(f"(position + skip) DIV {capacity} AS sequence_id"),
        expr(f"(position + skip) % {capacity} AS offset"),
    )


def pack_layout(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Compute the packing layout of `docs` (`doc_id`, `text`), with `ids_crc32` instead of `ids`.

    This avoids materializing or sorting token IDs. Documents whose pieces are split during
    placement are tokenized again to compute the segment checksums. Nulls, empty texts and
    duplicate rows are handled as in `tokenize_into_pieces`.
    """

    def tokenize_with_checksums(df: DataFrame) -> DataFrame:
        pieces = tokenize_into_pieces(df, tokenizer_path, capacity).withColumn(
            "ids_crc32", crc32("ids")
        )
        return pieces.withColumn("uncut", struct("start", "length"))

    output_cols = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    placed_df = materialize(
        place_pieces(tokenize_with_checksums(docs).drop("ids"), capacity, max_padding)
    )
    split_df = placed_df.filter("length < uncut.length")
    if split_df.isEmpty():
        return placed_df.select(output_cols)

    join_keys = ["doc_id", "uncut", "ids_crc32"]
    affected_docs = lookup_join(
        docs,
        materialize_lookup(split_df.select("doc_id").distinct()),
        ["doc_id"],
        "semi",
    )
    ids_df = (
        tokenize_with_checksums(affected_docs)
        .select(*join_keys, "ids")
        .dropDuplicates(join_keys)
    )
    segment_ids = _slice_token_ids("ids", expr("start - uncut.start"), col("length"))
    checksummed_df = lookup_join(split_df, ids_df, join_keys, "inner").withColumn(
        "ids_crc32", crc32(segment_ids)
    )
    return (
        placed_df.filter("length = uncut.length")
        .select(output_cols)
        .union(checksummed_df.select(output_cols))
    )


def _slice_token_ids(ids_col: str, offset: Column, length: Column) -> Column:
    return substring(ids_col, (4 * offset + 1).cast("int"), (4 * length).cast("int"))


def assemble_sequences(
    placed_df: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Concatenate placed pieces into rows of `sequence_id`, `n_tokens`, `ids` and piece `offsets`.

    `ids` is padded to `capacity` unless `n_tokens` is a power of two.
    """
    pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences_df = placed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces.alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        rpad(
            ids, (4 * padded_length).cast("int"), lit(pad_id.to_bytes(4, "little"))
        ).alias("ids"),
        col("pieces.offset").alias("offsets"),
    )


def plan_patterns(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield packing patterns and repeat counts that cover every piece in `length_counts`."""
    remaining = Counter(length_counts)
    while remaining:
        longest = Counter([max(remaining)])
        pattern = longest + find_best_fit_subset(
            remaining - longest, capacity - max(remaining)
        )
        repeats = min(remaining[length] // count for length, count in pattern.items())
        yield pattern, repeats
        remaining -= Counter(
            {length: count * repeats for length, count in pattern.items()}
        )


def find_best_fit_subset(
    length_counts: Mapping[int, int], max_sum: int
) -> Counter[int]:
    """Return the multiset of lengths with the largest sum up to `max_sum`, preferring long ones."""
    # Bit n of `sums` is set if a subset of the lengths seen so far adds up to n.
    sums, mask, history = 1, (2 << max_sum) - 1, []
    for length in sorted(length for length in length_counts if length <= max_sum):
        history.append((length, sums))
        for _ in range(min(length_counts[length], max_sum // length)):
            sums |= sums << length & mask

    total, subset = sums.bit_length() - 1, Counter()
    for length, prev_sums in reversed(history):
        count = min(length_counts[length], total // length)
        while not prev_sums >> total - count * length & 1:
            count -= 1
        if count:
            subset[length] = count
            total -= count * length
    return subset


def _enforce_padding_limit(
    patterns: list[PackingPattern], capacity: int, max_padding: float
) -> list[PackingPattern]:
    """Limit padding by merging the least-filled patterns into a final one that spans sequences."""

    def count_tokens(pattern: Counter[int]) -> int:
        return sum(length * count for length, count in pattern.items())

    retained = sorted(patterns, key=lambda entry: -count_tokens(entry[0]))
    merged = Counter()
    n_tokens = sum(count_tokens(pattern) * repeats for pattern, repeats in retained)
    excess = (
        capacity * sum(repeats for _, repeats in retained)
        - n_tokens
        - int(max_padding * n_tokens)
    )
    while retained and excess > 0:
        pattern, repeats = retained.pop()
        slack = capacity - count_tokens(pattern)
        n_merged = min(repeats, -(-excess // slack))
        merged.update({length: count * n_merged for length, count in pattern.items()})
        excess -= slack * n_merged
        if n_merged < repeats:
            retained.append((pattern, repeats - n_merged))
    return [*retained, (merged, 1)]


def _slots(
    length_counts: Mapping[int, int], patterns: list[PackingPattern], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Assign a contiguous range of piece ranks to each length in each pattern.

    Pieces are ranked by length, starting at 1. Positions are global token offsets across all
    sequences, including padding.
    """
    lengths = sorted(length_counts)
    next_rank = dict(
        zip(
            lengths,
            accumulate(map(length_counts.get, lengths), initial=1),
            strict=False,
        )
    )
    sequence_id = 0
    for pattern, repeats in patterns:
        position = sequence_id * capacity
        for length, count in pattern.items():
            yield length, next_rank[length], count * repeats, count, position
            next_rank[length] += count * repeats
            position += count * length
        sequence_id += repeats
