"""Brute-force and held-out accuracy tests for the language, quality and toxicity models. Toxic terms are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm.additive import BoostingTrainer
from quayside.llm.frames import sample_labelled_documents
from quayside.llm.language import LanguageModel, NgramHasher
from quayside.llm.quality import QualityModel, text_statistics
from quayside.llm.texts import TextBatch
from quayside.llm.toxicity import ToxicityModel
from quayside.llm.toxicity_features import dense_features
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs,
    collect_by_doc_id,
    random_text,
    make_docs_from_rows,
)
from tests.support.builders import make_df, collect_sorted_rows

ALPHABETS = {"aa": "aeioulmnst", "bb": "aeiokprstvz", "el": "αβγδεζηθικ"}
CLASSIFIER_EDGE_CASE_TEXTS = [
    *EDGE_CASE_TEXTS,
    "you",
    "snarg",
    "aa",
    "a",
    "5",
    "narg you",
    "",
    "x x",
    "x x x x x x",
    "",
]


def make_labels(spark, values, label_col):
    return make_df(spark, list(enumerate(values)), f"doc_id BIGINT, {label_col} INT")


def reloaded(spark, model, parent_dir):
    model_dir = str(parent_dir / "model [1]")
    model.save(spark, model_dir)
    return type(model).load(spark, model_dir)


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (random_text(n, 30, alphabet), lang)
        for n in range(30)
        for lang, alphabet in ALPHABETS.items()
    ]
    return LanguageModel.fit(
        make_df(spark, [*rows, (None, "aa"), ("zzz", None)], "text STRING, lang STRING")
    )


def test_ngram_counts_match_brute_force():
    texts = ["Abab, ÉA!", "", "b", "42"]
    offsets, _, counts = NgramHasher(longest=4, bits=24).counts(
        TextBatch.of(pa.array(texts))
    )
    for normalised, start, end in zip(
        [" abab éa ", "  ", " b ", "  "], offsets, offsets[1:]
    ):
        expected = Counter(
            normalised[i : i + n]
            for n in range(1, 5)
            for i in range(len(normalised) - n + 1)
        )
        assert sorted(counts[start:end]) == sorted(expected.values())


def test_identifies_language_of_unseen_texts_and_returns_und_without_letters(
    spark, language_model
):
    texts = [
        random_text(n, 12, alphabet).upper()
        for n in range(100, 120)
        for alphabet in ALPHABETS.values()
    ]
    predictions = collect_by_doc_id(
        language_model.identify(make_docs(spark, [*texts, None, "", "12 🙂 !"])),
        "lang_pred",
        "lang_score",
    )
    assert [lang for lang, _ in predictions[:-3]] == list(ALPHABETS) * 20
    assert all(0.9 < score <= 1 for _, score in predictions[:-3])
    assert predictions[-3:] == [("und", 0)] * 3


def test_language_filter_keeps_requested_languages_and_handles_missing_labels(
    spark, language_model
):
    docs = make_docs(spark, ["αβγ δεζ", "lumo nemu", "123", None, "совсем другой язык"])
    assert collect_by_doc_id(language_model.keep_identified(docs), "doc_id") == [0, 1]
    assert collect_by_doc_id(
        language_model.keep_identified(docs, wanted=["el"]), "doc_id"
    ) == [0]
    untrained_model = LanguageModel.fit(docs.selectExpr("text", "NULL AS lang"))
    assert collect_by_doc_id(untrained_model.identify(docs), "lang_pred") == ["und"] * 5
    assert collect_by_doc_id(untrained_model.keep_identified(docs), "doc_id") == [
        0,
        1,
        4,
    ]


def test_saved_model_cannot_be_overwritten_or_loaded_as_another_type(
    spark, language_model, tmp_path
):
    docs = make_docs(spark, ["αβγ δεζ", "ta", *EDGE_CASE_TEXTS])
    language_model.save(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        ToxicityModel(0.5).save(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        QualityModel.load(spark, str(tmp_path))
    assert collect_sorted_rows(
        LanguageModel.load(spark, str(tmp_path)).identify(docs)
    ) == collect_sorted_rows(language_model.identify(docs))


def test_fit_rejects_label_column_exceeding_max_languages(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        LanguageModel.fit(
            make_docs(spark, ["a", "b", "c"]), lang_col="doc_id", max_languages=2
        )


def test_learning_xor_requires_pairwise_interactions():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(int)

    def compute_accuracy(model):
        return np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])

    interaction_model, main_effects_model = (
        BoostingTrainer(n_pairs=n).fit(features[:3000], labels[:3000]) for n in (1, 0)
    )
    assert interaction_model.terms[-1].features == (1, 3)
    assert (
        compute_accuracy(interaction_model)
        > 0.95
        > 0.6
        > compute_accuracy(main_effects_model)
    )


def test_features_are_independent_of_other_texts_in_batch():
    def extract_features(texts):
        strings = pa.array([text or "" for text in texts])
        folds = np.zeros(len(texts), int)
        toxicity_features = dense_features(
            strings, pa.array(["snarg"]), np.ones((1, 1)), folds
        )
        return np.column_stack(
            [*text_statistics(strings).values(), toxicity_features]
        ).tolist()

    assert extract_features(CLASSIFIER_EDGE_CASE_TEXTS) == [
        extract_features([text])[0] for text in CLASSIFIER_EDGE_CASE_TEXTS
    ]


def test_text_statistics_match_known_values():
    actual = {
        name: values[0]
        for name, values in text_statistics(pa.array(["É b b.\n42 #\n42 #"])).items()
    }
    expected = {
        "words": 7,
        "capitals": 1 / 3,
        "digits": 4 / 16,
        "symbols": 2 / 16,
        "repeated_lines": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = make_docs_from_rows(
        spark,
        [*((n, "b") for n in range(50)), *((n, "a") for n in range(50)), (None, "c")],
    )
    labels_df = make_df(
        spark,
        [*((n, n % 4) for n in range(50)), (0, 1), (3, None), (None, 1)],
        "doc_id INT, y INT",
    )
    samples = [
        collect_sorted_rows(
            sample_labelled_documents(
                docs, labels_df.repartition(n), "y", 10, "doc_id", "text"
            )
        )
        for n in (1, 5)
    ]
    assert samples[0] == samples[1]
    assert len(samples[0]) == 10
    assert {row[1:] for row in samples[0]} == {(0, "a"), (1, "a")}


@pytest.mark.parametrize(
    "values",
    [
        "0D, 1D, 0.7D, 1.5D, double('NaN'), 1e99",
        "'0', '1', 'unsure', ''",
        "false, true, NULL",
    ],
)
def test_non_binary_labels_are_ignored_regardless_of_data_type(spark, values):
    labels_df = spark.sql(f"SELECT posexplode(array({values})) AS (doc_id, y)")
    sample_df = sample_labelled_documents(
        make_docs(spark, list("abcdef")), labels_df, "y", 10, "doc_id", "text"
    )
    assert collect_sorted_rows(sample_df, "label", "text") == [(0, "a"), (1, "b")]


def test_quality_model_generalises_to_held_out_texts(spark, tmp_path):
    transforms = [
        str,
        str,
        str,
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text[:30] * 20,
    ]
    texts = [transforms[n % 6](random_text(n, 20 + n % 70)) for n in range(420)]
    labels = [int(n % 6 < 3) for n in range(420)]
    docs = make_docs(spark, [*texts, *EDGE_CASE_TEXTS])
    model = QualityModel.fit(docs, make_labels(spark, labels[:300], "quality"))
    scores = collect_by_doc_id(model.score(docs), "quality_score")
    assert [int(score >= 0.7) for score in scores[300:420]] == labels[300:]
    assert all(0 <= score <= 1 for score in scores)
    capitals_table = model.tables["capitals",].table
    assert capitals_table[0] > capitals_table[-1]
    assert (
        collect_by_doc_id(reloaded(spark, model, tmp_path).score(docs), "quality_score")
        == scores
    )


def test_toxicity_model_generalises_to_unseen_suffixes_and_obfuscation(spark, tmp_path):
    rng = random.Random(0)
    labels = [int(n % 4 == 0) for n in range(500)]
    texts = [
        f"{random_text(n, 30)} {f'you {rng.choice(["snarg", "blorft"])}{random_text(-n, 1)}' * label} {random_text(n + 999, 9)}"
        for n, label in enumerate(labels)
    ]
    docs = make_docs(
        spark,
        [
            *texts,
            f"{random_text(-1, 39)} you 5N@RGish",
            f"{random_text(-2, 39)} you plonk",
            *EDGE_CASE_TEXTS,
        ],
    )
    model = ToxicityModel.fit(
        docs,
        make_labels(spark, labels[:400], "toxic"),
        known_terms=["Plonk"],
        n_trees=5,
    )
    scores = collect_by_doc_id(model.score(docs), "toxicity_score")
    assert [int(score >= 0.5) for score in scores[400:]] == [
        *labels[400:],
        1,
        1,
        *[0] * len(EDGE_CASE_TEXTS),
    ]
    assert list(model.calibration.predictions) == sorted(model.calibration.predictions)
    assert (
        collect_by_doc_id(
            reloaded(spark, model, tmp_path).score(docs), "toxicity_score"
        )
        == scores
    )


@pytest.mark.parametrize(
    ("model", "column"),
    [(QualityModel, "quality_score"), (ToxicityModel, "toxicity_score")],
)
def test_single_class_labels_produce_constant_score(spark, tmp_path, model, column):
    docs = make_docs(spark, ["a", "b", None])
    fitted_model = model.fit(docs, make_labels(spark, [1, 1, None], "y"), "y")
    assert collect_by_doc_id(fitted_model.score(docs), column) == pytest.approx(
        [0.75] * 3
    )
    assert collect_by_doc_id(
        reloaded(spark, fitted_model, tmp_path).score(docs), column
    ) == pytest.approx([0.75] * 3)
