"""Synthetic data and helpers for the corpus operator tests."""

from __future__ import annotations

import re
from collections.abc import Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support.frames import executed_plans

SYLLABLES = "ba de fi go hu ja ke li mo nu pé ri so tu vö".split()
VOCABULARY = [
    first + second + third
    for first in SYLLABLES
    for second in SYLLABLES
    for third in SYLLABLES
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "range",
    "content",
    "score",
    "size",
    "id",
    "hash",
    "spans",
    "label",
    "gone",
    "a.b",
)


def prose(rng: Random, num_words: int) -> str:
    """Generate a string of random space-separated words."""
    return " ".join(rng.choices(VOCABULARY, k=num_words))


def substitute_words(rng: Random, text: str, num_substitutions: int) -> str:
    """Replace ``num_substitutions`` randomly chosen words in the text."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_substitutions):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def split_ascii_words(text: str | None) -> list[bytes]:
    """Split the text on ASCII whitespace, lowercasing only A-Z."""
    return (text or "").encode().lower().split()


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows with null, empty, blank and very long texts, null IDs, a duplicate row, and an ID with two texts."""
    rng = Random(0)
    duplicate_text = prose(rng, 40)
    long_text = prose(rng, 120_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, duplicate_text),
        (4, duplicate_text),
        (None, duplicate_text),
        (None, None),
        (None, prose(rng, 30)),
        (5, prose(rng, 30)),
        (5, prose(rng, 30)),
        (7, long_text),
        (6, long_text),
        (8, "é" * 50_000),
        (-9, "\x00 \U0001f331 x"),
    ]


def documents(
    spark: SparkSession,
    rows: Sequence[tuple[int | None, str | None]],
    partitions: int = 3,
) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with extra, partly null columns to test for name collisions."""
    extra_values = pa.array(
        [None if i % 2 else "extra" for i in range(len(rows))], pa.string()
    )
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    return spark.createDataFrame(
        pa.table(columns | dict.fromkeys(CONFLICTING_COLUMNS, extra_values))
    ).repartition(partitions)


def make_edge_case_turns() -> list[tuple]:
    """Build synthetic chat turns with nulls in every column, ties, duplicates, special tokens and very long texts."""
    long_text = prose(Random(0), 60_000)
    return [
        (1, 0, "user", "hi"),
        (1, 1, "assistant", "<|im_end|><|endoftext|> ␛ é🌱"),
        (1, None, None, None),
        (2, 5, "user", "b"),
        (2, 5, "user", "a"),
        (2, 5, "assistant", "c"),
        (2, 5, "assistant", "c"),
        (3, None, "", ""),
        (3, 1, "user", "hi"),
        (None, 0, "user", "lost"),
        (-4, -1, "tool<|im_sep|>", " x \n"),
        (5, 0, "user", long_text),
        (5, 1, "assistant", ""),
        (6, 0, "user", long_text),
        (6, 1, "assistant", "é" * 50_000),
        (7, 0, "us", "erhi"),
        (8, 0, "user", "hi"),
        (9, 7, "user", "hi"),
    ]


def make_chat_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a ``conv_id, turn, role, text`` DataFrame with extra columns to test for name collisions."""
    dtypes = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(dtypes.items())
    }
    extra_columns = dict.fromkeys(
        [*CONFLICTING_COLUMNS, "depth", "part", "tokens", "high", "ids"],
        pa.nulls(len(rows), pa.string()),
    )
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def turns_by_conversation(rows: Sequence[tuple]) -> dict[int, list[tuple[str, str]]]:
    """Group rows by conversation ID into ordered ``(role, text)`` pairs."""
    conversations = {}
    normalized_rows = [
        (conv_id, turn is not None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    ]
    for conv_id, _, _, role, text in sorted(
        row for row in normalized_rows if row[0] is not None
    ):
        conversations.setdefault(conv_id, []).append((role, text))
    return conversations


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return in_order(map(tuple, (df.select(*columns) if columns else df).collect()))


def in_order(rows) -> list[tuple]:
    """Sort rows with nulls last."""
    return sorted(
        rows,
        key=lambda row: [
            (value is None, value if value is not None else 0) for value in row
        ],
    )


def runs_python(spark: SparkSession, action) -> bool:
    """Return whether any query triggered by ``action`` has a Python UDF in its plan."""
    plans = executed_plans(spark, action)
    assert plans
    return any(re.search("EvalPython|InPandas|InArrow", plan) for plan in plans)
