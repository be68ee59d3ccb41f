"""Helpers for building small test corpora. All texts, names, addresses and numbers are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

from tests.support.builders import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO",
    "\u00a0no break\x85space\u3000",
    "ÉCOLE école İ ẞ ǅ",
    "\x00\x1c nul\x00 ",
    "🙂 漢字とかな 🙂\U0010ffff",
    "?! -- ... 123",
]


def random_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzéß"
) -> str:
    """Generate a text of random words. Different seeds produce almost no overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def make_docs(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs from 0, shuffled across three partitions."""
    return make_docs_from_rows(spark, list(enumerate(texts)))


def make_docs_from_rows(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame with three partitions from ``(doc_id, text)`` pairs."""
    return make_df(spark, rows, "doc_id BIGINT, text STRING").repartition(3)


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted by ``doc_id``."""
    rows = sorted(df.collect(), key=lambda row: row.doc_id)
    return [
        row[columns[0]] if len(columns) == 1 else tuple(row[name] for name in columns)
        for row in rows
    ]
