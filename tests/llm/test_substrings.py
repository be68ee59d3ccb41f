"""Tests for substring deduplication against a brute-force reference."""

import random

import pytest

from quayside.llm.substrings import DIFFERENCE_COVERS, SubstringDedup
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs,
    collect_by_doc_id,
    random_text,
    make_docs_from_rows,
)
from tests.support.builders import collect_sorted_rows
from tests.support.stages import collect_stage_metrics


def reference_dedup_substrings(texts, window_size):
    seen = set()
    for text in texts:
        words, removed_indices = (text or "").encode().split(), set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                removed_indices.update(range(start, start + window_size))
            seen.add(window)
        yield len(words), len(removed_indices), [
            word for index, word in enumerate(words) if index not in removed_indices
        ]


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_every_residue(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


@pytest.mark.parametrize(
    ("session", "width"), [("spark", 20), ("strained_spark", 3), ("spark", 50)]
)
def test_deduplication_matches_brute_force_at_every_alignment(request, session, width):
    rng = random.Random(width)
    texts = [*EDGE_CASE_TEXTS, "la " * 200, "tick tock " * 70]
    for seed in range(400):
        passage = random_text(seed, width - seed % 3 + 1)
        for seed_offset in (1000, 2000):
            prefix = random_text(seed + seed_offset, rng.randrange(40))
            suffix = random_text(-seed - seed_offset, rng.randrange(3))
            texts.append(f"{prefix} {passage}\n{suffix}")
    texts += [" ".join(rng.choices("ab", [9, 1], k=150)) for _ in range(20)]
    rng.shuffle(texts)

    result_df = SubstringDedup(width).remove_repeats(
        make_docs(request.getfixturevalue(session), texts)
    )
    actual = collect_by_doc_id(result_df, "n_words", "n_removed", "kept_text")
    assert [
        (n_words, n_removed, text.encode().split())
        for n_words, n_removed, text in actual
    ] == list(reference_dedup_substrings(texts, width))


def test_preserves_whitespace_and_reports_spans_in_original_offsets(spark):
    result_df = SubstringDedup(3).remove_repeats(
        make_docs(spark, ["a é c", " 🙂\n\na  é\tc  stays\there a é c\n"])
    )
    assert collect_by_doc_id(result_df, "kept_text", "removed_spans") == [
        ("a é c", []),
        (" 🙂\n\nstays\there ", [(4, 10, 1, 3), (23, 28, 6, 3)]),
    ]


def test_duplicate_rows_count_as_one_document_and_null_ids_pass_through(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "a b c"),
        (None, "x y z"),
        (2, "a b c"),
        (2, "a b c"),
        (2, "x y z"),
    ]
    result_df = SubstringDedup(3).remove_repeats(make_docs_from_rows(spark, rows))
    expected = [
        (doc_id, "" if (doc_id, text) == (2, "a b c") else text)
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(result_df, "doc_id", "kept_text") == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_retains_null_and_empty_texts_and_lowest_id_occurrence_regardless_of_row_order(
    request, session
):
    edge_case_rows = [
        (None, None),
        (None, "a b c"),
        (4, None),
        (4, ""),
        (4, " \n"),
        (-3, "a b"),
    ]
    overlapping_rows = [
        (doc_id, f"w{doc_id} a b c") for doc_id in (2**40, 9, 9, 0, -2, -2, 5)
    ]
    result_df = SubstringDedup(3).remove_repeats(
        make_docs_from_rows(
            request.getfixturevalue(session), edge_case_rows + overlapping_rows
        )
    )
    expected = [(doc_id, text or "") for doc_id, text in edge_case_rows]
    expected += [
        (doc_id, text if doc_id == -2 else f"w{doc_id} ")
        for doc_id, text in overlapping_rows
    ]
    assert collect_sorted_rows(result_df, "doc_id", "kept_text") == sorted(
        expected, key=repr
    )


@pytest.fixture(scope="module")
def near_copies(strained_spark, tmp_path_factory):
    """Return 400 Parquet-backed documents of 300 words, in near-duplicate pairs that differ only in the last word."""
    path = str(tmp_path_factory.mktemp("near") / "docs")
    make_docs(
        strained_spark, [f"{random_text(n // 2, 299)} end{n}" for n in range(400)]
    ).write.parquet(path)
    return strained_spark.read.parquet(path)


def test_shuffle_bytes_per_anchor_and_window_are_under_twice_the_hash_size(
    strained_spark, near_copies
):
    stages = collect_stage_metrics(
        strained_spark, lambda: SubstringDedup().remove_repeats(near_copies).collect()
    )
    *_, anchor_stage, window_stage = sorted(
        stages, key=lambda stage: stage.shuffleWriteRecords()
    )
    assert anchor_stage.shuffleWriteBytes() < 2 * 8 * anchor_stage.shuffleWriteRecords()
    assert (
        window_stage.shuffleWriteBytes() < 2 * 12 * window_stage.shuffleWriteRecords()
    )


def test_input_is_scanned_twice_and_shuffled_once(strained_spark, near_copies):
    stages = collect_stage_metrics(
        strained_spark, lambda: SubstringDedup().remove_repeats(near_copies).collect()
    )
    scan_stages = [stage for stage in stages if stage.inputRecords()]
    assert [stage.inputRecords() for stage in scan_stages] == [400, 400]
    assert [stage.shuffleWriteRecords() for stage in scan_stages].count(400) == 1


@pytest.mark.parametrize("texts", [[], [None], ["a b c", "d e f", ""]])
def test_corpus_without_shared_anchors_is_unchanged(strained_spark, texts):
    result_df = SubstringDedup(3).remove_repeats(make_docs(strained_spark, texts))
    assert collect_by_doc_id(result_df, "kept_text") == [text or "" for text in texts]


def test_preserves_extra_columns_regardless_of_name(strained_spark):
    docs_df = make_docs(strained_spark, ["a b c", "a b c d"]).selectExpr(
        "*", "-doc_id AS anchors", "text AS _marks"
    )
    result_df = SubstringDedup(3).remove_repeats(docs_df)
    assert collect_by_doc_id(result_df, "anchors", "_marks", "kept_text") == [
        (0, "a b c", "a b c"),
        (-1, "a b c d", "d"),
    ]
