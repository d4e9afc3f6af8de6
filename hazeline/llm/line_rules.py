"""Quality rules for repetition within a document and boilerplate across a host's documents.

Menus, notices and signatures appear as lines shared by many documents from one host. These lines
are removed, and documents made up mostly of them are rejected. Only Spark built-ins are used.

Only line hashes are counted, then joined to the frequent lines on host and hash. The result is the
line positions to remove from each text, so row size does not grow with the size of a host.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    md5,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
)

from hazeline.functions.sql_text import identifier
from hazeline.llm.expressions import let, text_or_empty
from hazeline.operators.joins import lookup_join
from hazeline.session import materialize

SYMBOLS = "#*$%&|<>"
# Broadcast threshold for frequent lines and their positions: a few tens of megabytes.
BROADCAST_LINES = 500_000

_SPACES_WITHIN_LINES = "\t\v\f\r"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for removing lines and rejecting documents."""

    # A line is removed if its document frequency within a host exceeds both limits. With a share of
    # zero, the threshold is independent of host size.
    line_documents: int = 5
    line_share: float = 0.0
    # Minimum word count of a document, both before and after line removal.
    min_words: int = 10
    removed_percent: int = 50
    # Repeated words are those in n-grams of `window` words that occur more than once in a text.
    window: int = 5
    repeated_percent: int = 20

    def __post_init__(self) -> None:
        if self.line_share < 0:
            raise ValueError("line_share must not be negative.")


def apply_quality_rules(
    docs: DataFrame,
    host: Column | str = "source",
    text: str = "text",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics, pass/fail flags and the text with the host's frequent lines removed.

    - `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words`: see
      `compute_text_metrics`.
    - `base_failed`: the text has too few words or too many repeated words.
    - `n_removed_lines`, `n_removed_words`, `clean_text`: removal counts and the remaining text.
    - `kept`: the text passes the base checks and retains enough words after line removal.

    Line comparison ignores case, spacing and numeric values. Blank lines are never removed.
    Identical texts, including duplicate rows, count as one document and get the same result;
    deduplication is a separate step. Null text is treated as empty and fails. A null host is
    treated like any other host. Existing output columns are replaced, and empty input gives
    empty output.
    """
    host = col(identifier(host)) if isinstance(host, str) else host
    content = text_or_empty(text)
    host = xxhash64(host).alias("host")
    digest = unhex(md5(content)).alias("digest")
    line_hashes = transform(
        _normalise_lines(content), lambda line: when(line != "", xxhash64(line))
    )
    removals_df = _find_frequent_line_positions(
        docs.select(host, digest, line_hashes.alias("lines")), limits
    )

    metrics_df = docs.select(
        *(col(identifier(name)).alias(f"_{i}") for i, name in enumerate(docs.columns)),
        host,
        digest,
        inline(array(compute_text_metrics(content, limits.window))),
    )
    metric_names = metrics_df.columns[metrics_df.columns.index("digest") + 1 :]
    joined_df = lookup_join(metrics_df, removals_df, ["host", "digest"])
    text_col = text_or_empty(
        f"_{[name.lower() for name in docs.columns].index(text.lower())}"
    )
    removed_positions = coalesce("places", array().cast("array<int>"))
    n_words = col("n_words")
    n_removed = _count_words_in_lines(text_col, removed_positions).cast("long")
    base_failed = (n_words < limits.min_words) | (
        100 * col("n_repeat_words") > limits.repeated_percent * n_words
    )
    failed_after_removal = (n_words - n_removed < limits.min_words) | (
        100 * n_removed > limits.removed_percent * n_words
    )
    added_cols = {name: col(name) for name in metric_names} | {
        "base_failed": base_failed,
        "kept": ~base_failed & ~failed_after_removal,
        "n_removed_lines": size(removed_positions).cast("long"),
        "n_removed_words": n_removed,
        "clean_text": _remove_lines(text_col, removed_positions),
    }
    passthrough_cols = {
        name: col(f"_{i}")
        for i, name in enumerate(docs.columns)
        if name.lower() not in added_cols
    }
    output_cols = passthrough_cols | added_cols
    return joined_df.select(*output_cols.values()).toDF(*output_cols)


def compute_text_metrics(text: Column, window: int = 5) -> Column:
    """Return a struct of text metrics, splitting words on ASCII whitespace.

    - `n_words`, `n_symbols`: word and symbol counts.
    - `word_chars`: total code points in the words.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words in repeated n-grams of `window` words, including first occurrences.
    """
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    n_dup_lines = let(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    )

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(f"[{SYMBOLS}]")),
            "n_dup_lines": n_dup_lines,
            "n_repeat_words": _count_repeated_words(words, window),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(_words(text), build_metrics)


def _words(text: Column) -> Column:
    return array_remove(
        split(_replace_with_spaces(text, _SPACES_WITHIN_LINES + "\n"), " "), ""
    )


def _replace_with_spaces(text: Column, characters: str) -> Column:
    for character in characters:
        text = replace(text, lit(character), lit(" "))
    return text


def _sum_array(counts: Column) -> Column:
    return aggregate(counts, lit(0), lambda total, count: total + count)


def _count_repeated_words(words: Column, window: int) -> Column:
    """Count the words covered by duplicate n-grams, which are found by sorting on their hashes."""

    def find_duplicates(ngrams: Column) -> Column:
        return F.filter(
            ngrams,
            lambda ngram, i: (ngram["hash"] == get(ngrams, i - 1)["hash"])
            | (ngram["hash"] == get(ngrams, i + 1)["hash"]),
        )

    def count_covered_words(starts: Column) -> Column:
        # The first n-gram has no previous start; `least` ignores the resulting null.
        new_word_counts = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), lit(window))
        )
        return _sum_array(new_word_counts)

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = transform(
            hashes, lambda h, start: struct(h.alias("hash"), start.alias("start"))
        )
        starts = sort_array(let(sort_array(ngrams), find_duplicates)["start"])
        has_duplicates = size(array_distinct(hashes)) < size(hashes)
        return when(has_duplicates, let(starts, count_covered_words)).otherwise(0)

    ngram_starts = sequence(lit(1), size(words) - window + 1)
    hashes = transform(
        ngram_starts, lambda start: xxhash64(F.slice(words, start, window))
    )
    return when(size(words) > window, let(hashes, count_from_hashes)).otherwise(0)


def _normalise_lines(text: Column) -> Column:
    """Split text into lowercase lines, replacing each number with 0 and collapsing whitespace."""

    def collapse_spaces(line: Column) -> Column:
        collapsed = when(
            line.contains("  "), regexp_replace(line, " +", " ")
        ).otherwise(line)
        return trim(collapsed)

    normalised = regexp_replace(lower(text), "[0-9]+", "0")
    return transform(
        split(_replace_with_spaces(normalised, _SPACES_WITHIN_LINES), "\n"),
        collapse_spaces,
    )


def _find_frequent_line_positions(
    docs: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Return the positions (`places`) of frequent lines for each `host` and `digest` that has any.

    The input column `lines` holds one hash per line, or null for a blank line.
    """
    distinct_df = materialize(docs.distinct())
    frequent_df = materialize(_find_frequent_lines(distinct_df, limits))
    lines_df = distinct_df.selectExpr(
        "host", "digest", "posexplode(lines) AS (place, line)"
    )
    positions_df = materialize(
        lookup_join(
            lines_df,
            _broadcast_if_small(frequent_df, frequent_df.count()),
            ["host", "line"],
            "semi",
        )
        .groupBy("host", "digest")
        .agg(collect_list("place").alias("places"))
    )
    return _broadcast_if_small(
        positions_df, positions_df.agg(F.sum(size("places"))).first()[0] or 0
    )


def _find_frequent_lines(docs: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return each `host` and `line` hash whose document frequency exceeds the thresholds."""
    # Append a null sentinel to every non-blank document, so its count is the host's document total.
    line_counts_df = materialize(
        docs.selectExpr("host", "array_compact(array_distinct(lines)) AS lines")
        .selectExpr(
            "host",
            "explode(IF(size(lines) > 0, array_append(lines, NULL), NULL)) AS line",
        )
        .groupBy("host", "line")
        .agg(F.count("*").alias("documents"))
        .filter(col("documents") > limits.line_documents)
    )
    host_totals_df = line_counts_df.filter("line IS NULL").selectExpr(
        "host", "documents AS total"
    )
    return (
        lookup_join(
            line_counts_df.filter("line IS NOT NULL"), host_totals_df, ["host"], "inner"
        )
        .filter(col("documents") > limits.line_share * col("total"))
        .select("host", "line")
    )


def _broadcast_if_small(lookup: DataFrame, n_lines: int) -> DataFrame:
    return broadcast(lookup) if n_lines <= BROADCAST_LINES else lookup


def _count_words_in_lines(text: Column, positions: Column) -> Column:
    def concat_selected_lines(lines: Column) -> Column:
        return concat_ws(" ", transform(positions, lambda i: get(lines, i)))

    words = _words(let(split(text, "\n"), concat_selected_lines))
    return when(size(positions) == 0, 0).otherwise(size(words))


def _remove_lines(text: Column, positions: Column) -> Column:
    def concat_remaining_lines(lines: Column) -> Column:
        remaining_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
        return concat_ws("\n", transform(remaining_positions, lambda i: get(lines, i)))

    return when(size(positions) == 0, text).otherwise(
        let(split(text, "\n"), concat_remaining_lines)
    )
