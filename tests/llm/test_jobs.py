"""End-to-end tests for the built-in corpus jobs and the corpus pipeline."""

import hashlib
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from quayside import settings
from quayside.llm import jobs, jobs_sql
from quayside.llm.__main__ import main
from quayside.llm.token_files import DEFAULT_TOKENIZER
from quayside.llm.vocabularies import read_vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, random_text
from tests.llm.test_simhash import find_pairs_within_radius, fingerprint, groups
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows, run_sql

# Synthetic data: a text with an exact and a near duplicate, two texts that quote the benchmark, and one with PII.
ORIGINAL = random_text(1, 3000)
QUESTION = random_text(2, 20)
SEEDED_TEXTS = [
    ORIGINAL,
    ORIGINAL + " \n",
    ORIGINAL + " more",
    f"{random_text(3, 50)} {QUESTION}",
    f"{random_text(4, 900)} {QUESTION}",
]
SEEDED_TEXTS += ["é ann@example.org 10.0.0.1", "12 345", None]


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("planted")
    rows = [(n, text, "en") for n, text in enumerate([*SEEDED_TEXTS, *EDGE_CASE_TEXTS])]
    make_df(spark, rows, "doc_id BIGINT, text STRING, lang STRING").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    items = [(10, QUESTION), (9, QUESTION), (1, "two"), (2, None)]
    make_df(spark, items, "item_id BIGINT, text STRING").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def sample_texts(sample_dir):
    rows = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    return {row["doc_id"]: row["text"] for row in rows}


@pytest.mark.parametrize("folder", ["sample_dir", "planted_dir"])
@pytest.mark.parametrize(
    "name", ["exact_duplicates", "contamination", "repeated_passages"]
)
def test_job_matches_reference_sql(request, spark, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        getattr(jobs, name)(spark, data_dir).toArrow(),
        run_sql(getattr(jobs_sql, name.upper()), data_dir),
    )


def test_near_duplicates_match_brute_force(spark, sample_dir, sample_texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in sample_texts.items()}
    expected = [
        (f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in groups(
            fingerprints, find_pairs_within_radius(fingerprints, 2)
        ).items()
    ]
    assert (
        collect_by_doc_id(
            jobs.near_duplicates(spark, sample_dir), "fingerprint", "component_id"
        )
        == expected
    )


def test_token_records_match_tokenizer_output_on_full_texts(
    spark, sample_dir, sample_texts
):
    tokenizer = Tokenizer.from_buffer(read_vocabulary(None, DEFAULT_TOKENIZER))
    expected = []
    offset = 0
    for text in sample_texts.values():
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append(
            (
                offset,
                len(token_ids),
                zlib.crc32(
                    b"".join(token_id.to_bytes(4, "little") for token_id in token_ids)
                ),
            )
        )
        offset += len(token_ids)
    assert (
        collect_by_doc_id(
            jobs.token_records(spark, sample_dir), "start", "n_tokens", "ids_crc32"
        )
        == expected
    )


def test_sentencepiece_round_trips_all_sample_texts(spark, sample_dir, sample_texts):
    assert jobs.sentence_pieces(spark, sample_dir).where("round_trip").count() == len(
        sample_texts
    )


def test_personal_data_job_reports_pii_counts_and_spans(spark, planted_dir):
    actual = collect_by_doc_id(
        jobs.personal_data(spark, planted_dir),
        "n_email",
        "n_ip",
        "n_card",
        "base_sha256",
        "spans",
    )
    expected_spans = "email:2:17,ip:18:26"
    assert actual[5] == (
        1,
        1,
        0,
        hashlib.sha256(expected_spans.encode()).hexdigest(),
        f"removed:0:1,{expected_spans}",
    )
    assert actual[7] == (0, 0, 0, hashlib.sha256(b"").hexdigest(), "")


@pytest.mark.parametrize(
    ("job", "table", "is_right", "fold", "least"),
    [
        (jobs.languages, "documents", "lang_pred = lang", (4, 2), 0.98),
        (jobs.quality_scores, "labels", "predicted = quality", (4, 2), 0.96),
        (jobs.toxicity_scores, "labels", "predicted = toxic", (5, 0), 0.93),
    ],
)
def test_classifiers_are_accurate_on_held_out_documents(
    spark, sample_dir, job, table, is_right, fold, least
):
    predictions_df = job(spark, sample_dir).join(
        jobs.read_table(spark, sample_dir, table), "doc_id"
    )
    rows = predictions_df.selectExpr(
        "doc_id", "held_out", "score", f"{is_right} AS is_right"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % fold[0] == fold[1])
        for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    correct_flags = [row.is_right for row in rows if row.held_out]
    assert sum(correct_flags) >= least * len(correct_flags)


def test_job_runs_from_cli(planted_dir, tmp_path):
    main(
        [
            "exact_duplicates",
            "--data-dir",
            planted_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert pq.read_table(tmp_path / "result").num_rows == len(SEEDED_TEXTS) + len(
        EDGE_CASE_TEXTS
    )


def test_pipeline_applies_all_stages_and_cleans_up_intermediate_outputs(
    spark, planted_dir
):
    actual = collect_by_doc_id(
        corpus_pipeline.run(spark, planted_dir).where(f"doc_id < {len(SEEDED_TEXTS)}"),
        "doc_id",
        "round_trip",
    )
    assert actual == [(1, True), (4, True), (5, True)]
    shared_dir = Path(settings.get_shared_dir(spark).removeprefix("file:"))
    assert [
        name for name, _ in corpus_pipeline.STAGES if list(shared_dir.glob(f"{name}-*"))
    ] == ["sentencepiece"]
