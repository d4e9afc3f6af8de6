"""Convert chat logs to training text, dropping conversations that are prefixes of longer ones.

Chat services log the full history with every request, so a conversation of n turns appears n
times, each a prefix of the next. A rolling hash over the turns fingerprints every prefix, and a
conversation is maximal if its fingerprint matches no proper prefix. Only Spark built-ins are used.

To avoid collecting a long conversation in one task, ordered operations run on parts of
`part_turns` turn numbers, and only per-part aggregates are propagated between parts.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    expr,
    length,
    lit,
    max_by,
    md5,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from hazeline.llm.expressions import text_or_empty
from hazeline.operators.joins import lookup_join
from hazeline.session import materialize

PART_TURNS = 512

# A fingerprint is two independent 64-bit hashes, to avoid collisions across billions of prefixes.
_HASH_HALVES = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as `before_role`, its role, `after_role`, its text and `after_text`."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Render the maximal conversations in `turns` (`conv_id`, `turn`, `role`, `text`).

    The output columns are `conv_id`, `first_turn` (number of turns before this row), `n_turns`,
    `text`, `loss_spans` (code point ranges of the trained role's text, including end markers),
    `conv_turns` and `n_copies` (number of identical conversations; the lowest id is kept). Each
    conversation produces one row per range of `part_turns` turn numbers, usually a single row.

    Duplicate rows count once. Turns with a null number sort last in the row containing turn 0.
    Distinct turns with the same number are all kept, in a deterministic order. Null text is treated
    as empty and a null role as `unknown`. Rows with a null `conv_id` are dropped. Other columns are
    ignored, and empty input produces empty output.
    """
    normalised = _normalise_turns(turns, part_turns)
    prefixes = materialize(_add_prefix_hashes(normalised))
    offsets = prefixes.groupBy("conv_id", "part").agg(
        F.min("position").alias("first_turn")
    )
    maximal_parts = lookup_join(
        offsets, _filter_maximal_conversations(prefixes), ["conv_id"], "inner"
    )

    sorted_turns = sort_array(collect_set(struct("turn", "digest", "role", "text")))
    parts = normalised.groupBy("conv_id", "part").agg(sorted_turns.alias("turns"))
    rendered = transform("turns", lambda turn: concat(*_render_turn(turn, template)))
    return parts.join(maximal_parts, ["conv_id", "part"]).select(
        "conv_id",
        "first_turn",
        size("turns").cast("long").alias("n_turns"),
        concat_ws("", rendered).alias("text"),
        _loss_spans(col("turns"), template).alias("loss_spans"),
        "conv_turns",
        "n_copies",
    )


def _normalise_turns(turns: DataFrame, part_turns: int) -> DataFrame:
    role = coalesce("role", lit("unknown"))
    text = text_or_empty("text")
    return turns.filter("conv_id IS NOT NULL").select(
        "conv_id",
        expr(f"coalesce(turn, 0) DIV {int(part_turns)} AS part"),
        coalesce(col("turn").cast("long"), lit(2**63 - 1)).alias("turn"),
        role.alias("role"),
        text.alias("text"),
        unhex(md5(concat_ws(":", length(role), role, text))).alias("digest"),
    )


def _add_prefix_hashes(normalised: DataFrame) -> DataFrame:
    """Return each turn's `position` and exclusive (`before`) and inclusive (`through`) prefix hashes."""
    turns = normalised.select("conv_id", "part", "turn", "digest").distinct()
    indexed = _aggregate_preceding_turns(turns, F.sum, {"position": lit(1)})
    hashes = {half: xxhash64(lit(half), "position", "digest") for half in _HASH_HALVES}
    return _aggregate_preceding_turns(indexed, bit_xor, hashes).select(
        "conv_id",
        "part",
        "position",
        struct(*_HASH_HALVES).alias("before"),
        struct(*(hashes[h].bitwiseXOR(col(h)).alias(h) for h in _HASH_HALVES)).alias(
            "through"
        ),
    )


def _aggregate_preceding_turns(
    turns: DataFrame,
    agg_fn: Callable[[Column | str], Column],
    values: dict[str, Column],
) -> DataFrame:
    """Add the running sum or XOR of each of `values` over the conversation's preceding turns."""
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    part_window = preceding.partitionBy("conv_id").orderBy("part")
    turn_window = preceding.partitionBy("conv_id", "part").orderBy("turn", "digest")

    rows = turns.withColumns(values)
    totals = rows.groupBy("conv_id", "part").agg(
        *(agg_fn(name).alias(name) for name in values)
    )
    offsets = totals.withColumns(
        {name: coalesce(agg_fn(name).over(part_window), lit(0)) for name in values}
    )
    # Each part's offset row has a null turn number, so it sorts before the part's turns.
    return (
        rows.unionByName(offsets, allowMissingColumns=True)
        .withColumns({name: agg_fn(name).over(turn_window) for name in values})
        .filter("turn IS NOT NULL")
    )


def _filter_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    conversations = prefixes.groupBy("conv_id").agg(
        max_by("through", "position").alias("fingerprint"),
        count("*").alias("conv_turns"),
    )
    deduplicated = conversations.groupBy("fingerprint").agg(
        F.min("conv_id").alias("conv_id"),
        F.min("conv_turns").alias("conv_turns"),
        count("*").alias("n_copies"),
    )
    proper_prefixes = prefixes.select(col("before").alias("fingerprint")).distinct()
    return deduplicated.join(proper_prefixes, "fingerprint", "left_anti").drop(
        "fingerprint"
    )


def _render_turn(turn: Column, template: ChatTemplate) -> tuple[Column, Column]:
    """Return the rendered header and body of a turn."""
    header = concat(lit(template.before_role), turn["role"], lit(template.after_role))
    return header, concat(turn["text"], lit(template.after_text))


def _loss_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        header, body = _render_turn(turn, template)
        start = acc["chars"] + length(header)
        end = start + length(body)
        appended = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["role"] == template.trained_role, appended).otherwise(
            acc["spans"]
        )
        return struct(end.alias("chars"), spans.alias("spans"))

    initial = struct(lit(0), array()).cast(
        "struct<chars: int, spans: array<struct<start: int, end: int>>>"
    )
    return aggregate(turns, initial, accumulate_spans)["spans"]
