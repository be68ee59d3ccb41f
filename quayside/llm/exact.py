"""Two-pass exact deduplication that shuffles only candidate duplicates.

The first pass builds a Bloom filter of the duplicated hashes. The second groups the rows that match the filter by
SHA-256, which resolves false positives, while all other rows bypass the shuffle.

Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as empty. Each group
keeps the row with the most characters, breaking ties by lowest id, with nulls last. If rows still tie, as identical
rows do, exactly one is kept. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.repeat_filter import MAX_FILTER_BYTES, build_duplicate_filter
from quayside.operators.joins import lookup_join
from quayside.operators.pinning import pin

_WHITESPACE = " \t\n\x0b\x0c\r"


def _text_sha256(text_col: str) -> Column:
    text = F.coalesce(text_col, F.lit(""))
    for character in _WHITESPACE:
        text = F.replace(text, F.lit(character))
    return F.sha2(text, 256).alias("text_sha256")


def _dedup_rank(id_col: str, text_col: str) -> Column:
    """Build a sort key that is lowest for the row to keep."""
    return F.struct(
        (-F.zeroifnull(F.length(text_col))).alias("shortness"),
        F.isnull(id_col).alias("unnamed"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("text_hash"),
    ).alias("rank")


def _split_duplicate_candidates(
    df: DataFrame, n_rows: int, max_filter_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into those whose ``text_sha256`` is definitely unique and candidate duplicates."""
    short_hash = F.xxhash64("text_sha256")
    might_be_duplicate = build_duplicate_filter(
        df.select(short_hash.alias("hash")), n_rows, max_filter_bytes
    )
    flagged_df = df.withColumn("suspect", might_be_duplicate(short_hash))
    return flagged_df.where("NOT suspect").drop("suspect"), flagged_df.where(
        "suspect"
    ).drop("suspect")


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Keep one row per duplicate group, with all its columns. See the module docstring for which row is kept."""
    hashed_df = docs.select(
        F.struct("*").alias("row"),
        _text_sha256(text_col),
        _dedup_rank(id_col, text_col),
    )
    unique_df, candidates_df = _split_duplicate_candidates(
        hashed_df, docs.count(), max_filter_bytes
    )
    deduplicated_df = candidates_df.groupBy("text_sha256").agg(
        F.min_by("row", "rank").alias("row")
    )
    return unique_df.select("row").union(deduplicated_df.select("row")).select("row.*")


def exact_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return each row's id, ``keep_id`` (the id of the kept row), ``group_size``, ``kept`` and ``text_sha256``.

    Exactly one row per group is ``kept``, even among identical rows. See the module docstring for which one.
    """
    row_id = F.monotonically_increasing_id().alias("serial")
    hashed = pin(
        docs.select(_text_sha256(text_col), _dedup_rank(id_col, text_col), row_id)
    )
    unique_df, candidates_df = _split_duplicate_candidates(
        hashed.rows, hashed.max_rows, max_filter_bytes
    )
    groups_df = candidates_df.groupBy("text_sha256").agg(
        F.expr("min(struct(rank, serial)) AS best"), F.count("*").alias("n")
    )
    joined_df = lookup_join(
        candidates_df, groups_df.where("n > 1"), "text_sha256", "left"
    )
    return joined_df.unionByName(unique_df, allowMissingColumns=True).select(
        F.col("rank.id").alias(id_col),
        F.coalesce("best.rank", "rank")["id"].alias("keep_id"),
        F.coalesce("n", F.lit(1)).alias("group_size"),
        F.expr("best IS NULL OR best.serial = serial").alias("kept"),
        "text_sha256",
    )
