"""Test helpers for building small synthetic corpora."""

import random
import re

import pyarrow as pa

# Covers nulls, duplicates, unusual whitespace, Unicode, special tokens and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "twice the same",
    "twice the same",
    "  leading,   inner and trailing" + " " * 37,
    "tabs\tand\x0bfeeds\x0cand\r\nbreaks\n\n\nend\n",
    "no break   and wide \u0085 \x1c spaces",
    "It's 3.14, isn't it? DON'T!!",
    "naïve Ünïcode 漢字仮名 🙂🙃 \U0010ffff \x00 �",
    "▁own▁▁marks <s> </s> <unk> <0x41> <|endoftext|> end",
    "x" * 30_000,
    "long line of words " * 8_000,
]


def make_documents(spark, texts, **columns):
    """Build a DataFrame of texts and any extra columns. `doc_id` defaults to a 0-based index."""
    ids = pa.array(columns.pop("doc_id", range(len(texts))), pa.int64())
    extra_columns = {
        name: pa.array(values, pa.string()) for name, values in columns.items()
    }
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string()), **extra_columns})
    )


def collect_by_id(df, key="doc_id"):
    """Collect rows into a dict indexed by the `key` column, asserting that it is unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def random_text(seed, n_words):
    """Generate a list of random words. Different seeds are very unlikely to share a word."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(n_words)
    ]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|InArrow", plan))
