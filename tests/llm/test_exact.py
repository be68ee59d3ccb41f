"""Tests for exact deduplication and its Bloom filter."""

import hashlib

import pytest
from pyspark.sql import functions as F

from quayside.llm.exact import drop_exact_duplicates, exact_duplicate_groups
from quayside.llm.repeat_filter import build_duplicate_filter
from tests.llm.support import make_docs, collect_by_doc_id, make_docs_from_rows
from tests.support.builders import collect_sorted_rows

TEXTS = [
    "ab c",
    "a b\tc",
    "abc",
    "a\nb c",
    "ABC",
    "ab\u00a0c",
    None,
    "",
    " ",
    "é",
    "é ",
]
KEEP_IDS = [1, 1, 1, 1, 4, 5, 8, 8, 8, 10, 10]


@pytest.mark.parametrize(
    ("session", "max_filter_bytes"), [("spark", 1 << 20), ("strained_spark", 8)]
)
def test_keeps_longest_duplicate_with_lowest_id_regardless_of_filter_saturation(
    request, session, max_filter_bytes
):
    docs = make_docs(request.getfixturevalue(session), TEXTS)
    groups_df = exact_duplicate_groups(docs, max_filter_bytes=max_filter_bytes)
    actual = collect_by_doc_id(
        groups_df, "keep_id", "group_size", "kept", "text_sha256"
    )
    assert [row[:3] for row in actual] == [
        (keep_id, KEEP_IDS.count(keep_id), keep_id == n)
        for n, keep_id in enumerate(KEEP_IDS)
    ]
    assert actual[0][3] == hashlib.sha256(b"abc").hexdigest()
    deduplicated_df = drop_exact_duplicates(docs, max_filter_bytes=max_filter_bytes)
    assert collect_by_doc_id(deduplicated_df, "doc_id", "text") == [
        (n, TEXTS[n]) for n in sorted(set(KEEP_IDS))
    ]


def test_deduplicates_identical_rows_and_ranks_null_ids_last(spark):
    docs = make_docs_from_rows(
        spark, [(7, "a"), (7, "a"), (None, "a"), (None, "b"), (None, "b"), (7, "c")]
    )
    assert collect_sorted_rows(drop_exact_duplicates(docs)) == [
        (7, "a"),
        (7, "c"),
        (None, "b"),
    ]
    retained_df = exact_duplicate_groups(docs).where("kept")
    assert collect_sorted_rows(retained_df, "doc_id", "keep_id", "group_size") == [
        (7, 7, 1),
        (7, 7, 3),
        (None, None, 2),
    ]


@pytest.mark.parametrize(
    ("max_bytes", "max_false_share"), [(1 << 20, 0.01), (1 << 15, 0.03)]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, max_bytes, max_false_share
):
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id >= 88000 THEN id - 87000 ELSE id END AS key"
    hashed_df = (
        spark.range(0, 90_000, 1, 7)
        .selectExpr(key_expr)
        .withColumn("hash", F.xxhash64("key"))
    )
    might_be_duplicate = build_duplicate_filter(
        hashed_df.select("hash"), 90_000, max_bytes
    )
    keys_df = (
        hashed_df.groupBy("hash")
        .count()
        .select(
            F.expr("count > 1 AS repeats"), might_be_duplicate("hash").alias("flagged")
        )
    )
    positive_rates = dict(
        keys_df.groupBy("repeats").agg(F.avg(F.col("flagged").cast("int"))).collect()
    )
    assert positive_rates[True] == 1
    assert positive_rates[False] < max_false_share


def test_only_duplicate_candidates_are_shuffled(spark, capsys):
    drop_exact_duplicates(
        spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
    ).explain()
    passthrough_plan, candidates_plan = capsys.readouterr().out.split("Exchange")
    assert "Union" in passthrough_plan and "NOT pythonUDF" in passthrough_plan
    assert "AND pythonUDF" in candidates_plan and "NOT pythonUDF" not in candidates_plan
