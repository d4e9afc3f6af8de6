"""Tests for chat formatting, using synthetic conversation turns."""

import random

import pytest

from hazeline.llm.chat import ChatTemplate, format_chats
from hazeline.llm.plans import maximal_chats
from tests.llm.support import collect_by_id, uses_python_udf
from tests.support import create_df, values

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PLAIN_TEMPLATE = ChatTemplate("[", "]", ";")


@pytest.mark.parametrize("part_turns", [2, 512])
def test_removes_duplicate_and_prefix_conversations(spark, part_turns):
    rng = random.Random(1)
    messages = [("user", "a"), ("user", "b"), ("assistant", "a")]
    chats = [tuple(rng.choices(messages, k=rng.randint(1, 6))) for _ in range(150)]
    # Vary the start and step of the turn numbers across conversations.
    rows = [
        (conv_id, conv_id % 3 + position * (1 + conv_id % 2), *turn)
        for conv_id, chat in enumerate(chats)
        for position, turn in enumerate(chat)
    ]
    prefixes = {chat[:end] for chat in chats for end in range(len(chat))}
    expected = {
        chats.index(chat): (
            "".join(f"[{role}]{text};" for role, text in chat),
            chats.count(chat),
        )
        for chat in set(chats) - prefixes
    }

    actual, turn_counts = {}, {}
    for part in sorted(
        format_chats(
            create_df(spark, SCHEMA, rows), PLAIN_TEMPLATE, part_turns
        ).collect()
    ):
        assert (
            part.first_turn == turn_counts.get(part.conv_id, 0)
            and part.n_turns <= part_turns
        )
        turn_counts[part.conv_id] = part.first_turn + part.n_turns
        actual[part.conv_id] = (
            actual.get(part.conv_id, [""])[0] + part.text,
            part.n_copies,
        )
    assert actual == expected


def test_handles_edge_case_turns(spark):
    long_text = "é" * 200_000
    rows = [
        (1, 0, "user", "hi"),
        (1, 0, "user", "hi"),
        (1, None, "assistant", "last"),
        (1, 1, None, None),
        (1, 2, "assistant", long_text),
        (2, 0, "user", "hi"),
        (3, 5, "user", "one"),
        (3, 5, "user", "two"),
        (None, 0, "user", "stray"),
    ]
    turns_df = create_df(spark, SCHEMA, rows).selectExpr(
        "*", "1 AS part", "2 AS digest", "3 AS position"
    )
    chats = collect_by_id(format_chats(turns_df, PLAIN_TEMPLATE), "conv_id")
    assert chats.keys() == {1, 3}
    assert (
        chats[1].text == f"[user]hi;[unknown];[assistant]{long_text};[assistant]last;"
    )
    assert [chats[1].text[start:end] for start, end in chats[1].loss_spans] == [
        f"{long_text};",
        "last;",
    ]
    assert sorted(chats[3].text.split(";")) == ["", "[user]one", "[user]two"]


def test_handles_empty_input(spark):
    assert format_chats(create_df(spark, SCHEMA, [])).collect() == []


def test_formats_sample_without_python_udfs(spark, sample_dir):
    chats_df = maximal_chats(spark, sample_dir)
    turns_df = spark.read.parquet(f"{sample_dir}/conversations.parquet")
    assert set(values(chats_df, "conv_id", "n_turns")) <= set(
        values(turns_df.groupBy("conv_id").count())
    )
    assert not chats_df.isEmpty() and not uses_python_udf(chats_df)
