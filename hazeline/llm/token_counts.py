"""Count tokens per section from a single tokenization of the whole document.

Tokenizing sections separately changes the tokens at their boundaries, so the counts would not sum
to the model's input length. Instead, each token's character span is joined to the section spans.
"""

from typing import Literal, get_args

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)

from hazeline.llm.arrays import Ragged, lengths_to_offsets, build_struct_lists
from hazeline.llm.batches import with_arrow_columns
from hazeline.llm.byte_bpe import ByteBpe
from hazeline.llm.expressions import text_or_empty
from hazeline.llm.vocabularies import BroadcastTokenizer

AllocationRule = Literal["first", "last", "most"]

_SECTION_SCHEMA = "section int, field string, char_start long, char_end long, n_tokens long, n_crossing long"


def field_sections(*columns: str, separator: str = "\n") -> Column:
    """Build one section per non-null text column, appending `separator` to each."""
    sections = (
        when(
            col(name).isNotNull(),
            struct(
                lit(name).alias("field"),
                concat(text_or_empty(name), lit(separator)).alias("text"),
            ),
        )
        for name in columns
    )
    return array_compact(array(*sections))


def line_sections(text_col: str = "text") -> Column:
    """Split text after each newline, labelling the first section `lead` and the rest `body`."""
    return transform(
        regexp_extract_all(text_or_empty(text_col), lit(r"[^\n]++\n?|\n"), 0),
        lambda line, index: struct(
            when(index == 0, "lead").otherwise("body").alias("field"),
            line.alias("text"),
        ),
    )


def count_section_tokens(
    docs: DataFrame,
    sections: Column,
    tokenizer_path: str,
    rule: AllocationRule = "most",
) -> DataFrame:
    """Return one row per document section with its token counts.

    `sections` is an array of `(field, text)` structs whose texts concatenate to the document. The
    output adds `doc_tokens`, `section` (0-based), `field`, `char_start` and `char_end` (code
    points, end exclusive), `n_tokens`, and `n_crossing` (assigned tokens that overlap another
    section) to `docs`. Existing columns with these names are replaced.

    `rule` assigns a boundary-crossing token to the section containing its `first` character, its
    `last` character, or `most` characters (earliest on ties), so `n_tokens` sums to `doc_tokens`.
    Null text is treated as empty, and empty sections have no tokens. A document without sections
    gets one empty section with a null field. Duplicate rows are counted independently, and empty
    input yields empty output.
    """
    if rule not in get_args(AllocationRule):
        raise ValueError(f"The rule must be one of {get_args(AllocationRule)}.")
    codec = BroadcastTokenizer(docs.sparkSession, tokenizer_path, ByteBpe)

    def count_tokens(batch: pa.ListArray) -> list:
        flat_sections = batch.flatten()
        doc_offsets = lengths_to_offsets(batch.value_lengths().to_numpy())
        texts = Ragged.of_texts(flat_sections.field("text"))
        ids = codec.get().encode(texts.merge(doc_offsets))

        # Offsets are batch-relative. A token with part of a character spans the whole character.
        byte_to_char = lengths_to_offsets((texts.values & 0xC0) != 0x80)
        byte_offsets = lengths_to_offsets(codec.get().token_bytes[ids.values])
        starts = byte_to_char[byte_offsets[:-1] + 1] - 1
        ends = byte_to_char[byte_offsets[1:]]
        boundaries = byte_to_char[texts.bounds]
        section_ids, is_crossing = _assign_tokens_to_sections(
            starts, ends, boundaries, rule
        )

        first_section = np.repeat(doc_offsets[:-1], np.diff(doc_offsets))
        section_counts = build_struct_lists(
            doc_offsets,
            section=np.arange(len(flat_sections)) - first_section,
            field=flat_sections.field("field"),
            char_start=boundaries[:-1] - boundaries[first_section],
            char_end=boundaries[1:] - boundaries[first_section],
            n_tokens=np.bincount(section_ids, minlength=len(flat_sections)),
            n_crossing=np.bincount(
                section_ids[is_crossing], minlength=len(flat_sections)
            ),
        )
        return [ids.lengths, section_counts]

    schema = f"doc_tokens long, section array<struct<{_SECTION_SCHEMA}>>"
    counts_df = with_arrow_columns(
        docs, _normalise_sections(sections), count_tokens, schema
    )
    exploded_df = counts_df.withColumn("section", explode("section"))
    field_names = exploded_df.schema["section"].dataType.names
    return exploded_df.withColumns({name: col("section")[name] for name in field_names})


def _normalise_sections(sections: Column) -> Column:
    def normalise(field: Column, text: Column) -> Column:
        text = coalesce(make_valid_utf8(text), lit(""))
        return struct(field.cast("string").alias("field"), text.alias("text"))

    normalised = transform(
        sections, lambda section: normalise(section["field"], section["text"])
    )
    return when(size(sections) > 0, normalised).otherwise(
        array(normalise(lit(None), lit("")))
    )


def _assign_tokens_to_sections(
    starts: np.ndarray, ends: np.ndarray, boundaries: np.ndarray, rule: AllocationRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's assigned section index and whether it crosses a section boundary."""
    first_section = np.searchsorted(boundaries, starts, side="right") - 1
    last_section = np.searchsorted(boundaries, ends, side="left") - 1
    is_crossing = first_section < last_section
    section_ids = last_section if rule == "last" else first_section
    if rule == "most":
        for token in np.flatnonzero(is_crossing):
            overlap_bounds = boundaries[first_section[token] : last_section[token] + 2]
            section_ids[token] += np.diff(
                overlap_bounds.clip(starts[token], ends[token])
            ).argmax()
    return section_ids, is_crossing
