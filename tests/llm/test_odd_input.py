"""Edge-case tests for all operators and stages: nulls, long texts, duplicates, empty input and column name clashes."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from quayside.llm.decontamination import Decontaminator
from quayside.llm.exact import exact_duplicate_groups
from quayside.llm.language import LanguageModel
from quayside.llm.pii import Sanitiser
from quayside.llm.quality import QualityModel
from quayside.llm.sentence_pieces import decode_pieces, encode_pieces
from quayside.llm.simhash import SimHash
from quayside.llm.substrings import SubstringDedup
from quayside.llm.token_files import TokenFileStore
from quayside.llm.toxicity import ToxicityModel
from quayside.storage import unique_token
from tests.llm.support import EDGE_CASE_TEXTS, random_text
from tests.support.builders import make_df

ROWS = [
    (n, text, "en" if n % 3 else None)
    for n, text in enumerate(
        [*EDGE_CASE_TEXTS, random_text(0, 4000) * 100, "x" * 300_000]
    )
]
ROWS += [
    (None, "no id", "en"),
    (None, None, None),
    (50, "twice", "en"),
    (50, "twice", "en"),
    (50, "same id", "fr"),
]
INTERNAL_COLUMN_NAMES = "row key id rank label features count anchors _fields _marks _findings _language _score a.b".split()
OUTPUT_COLUMN_NAMES = "n_words n_hit fingerprint kept lang_pred piece_ids pii_spans quality_score toxicity_score".split()


def derive_labels(docs):
    return docs.selectExpr(
        "doc_id", "nullif(doc_id % 3, 2) AS quality", "nullif(doc_id % 3, 2) AS toxic"
    )


def read_benchmark(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


ANNOTATION_OPERATORS = {
    "pieces": lambda spark, docs, data_dir: decode_pieces(encode_pieces(docs)),
    "findings": lambda spark, docs, data_dir: Decontaminator(
        read_benchmark(spark, data_dir)
    ).annotate(docs),
    "pii": lambda spark, docs, data_dir: Sanitiser(["twice"]).sanitise(docs),
    "quality": lambda spark, docs, data_dir: QualityModel.fit(
        docs, derive_labels(docs)
    ).score(docs),
    "language": lambda spark, docs, data_dir: LanguageModel.fit(docs).identify(docs),
    "substrings": lambda spark, docs, data_dir: SubstringDedup().remove_repeats(docs),
    "toxicity": lambda spark, docs, data_dir: ToxicityModel.fit(
        docs, derive_labels(docs), n_trees=2
    ).score(docs),
}
REPORT_OPERATORS = {
    "components": lambda spark, docs, data_dir: SimHash().components(docs),
    "groups": lambda spark, docs, data_dir: exact_duplicate_groups(docs),
    "records": lambda spark, docs, data_dir: TokenFileStore.write(
        docs, f"{data_dir}/{unique_token()}"
    ).read(),
}
OPERATORS = ANNOTATION_OPERATORS | REPORT_OPERATORS | dict(STAGES)


@pytest.fixture(scope="module")
def docs(spark):
    df = make_df(spark, ROWS, "doc_id BIGINT, text STRING, lang STRING")
    conflicting_columns = {
        name: F.create_map(F.lit(name), F.lit(1))
        for name in INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES
    }
    return df.withColumns(conflicting_columns).repartition(2)


@pytest.fixture(scope="module")
def results(spark, docs, tmp_path_factory):
    """Run the cases concurrently, since each spends most of its time waiting when the input is small."""
    data_dir = str(tmp_path_factory.mktemp("odd-corpus"))
    make_df(
        spark, [(1, "twice"), (None, None)], "item_id INT, text STRING"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    pool = ThreadPoolExecutor(4)
    yield {
        (name, case): pool.submit(
            lambda op, df: op(spark, df, data_dir).toArrow(), operator, input_df
        )
        for name, operator in OPERATORS.items()
        for case, input_df in [("odd", docs), ("empty", docs.where("doc_id = -1"))]
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output_with_same_columns(results, name):
    empty_result = results[name, "empty"].result()
    assert (empty_result.num_rows, empty_result.column_names) == (
        0,
        results[name, "odd"].result().column_names,
    )


@pytest.mark.parametrize(
    "name", [*ANNOTATION_OPERATORS, *REPORT_OPERATORS, "sentencepiece"]
)
def test_returns_one_output_row_per_edge_case_row(results, name):
    doc_ids = results[name, "odd"].result()["doc_id"].to_pylist()
    assert sorted(doc_ids, key=repr) == sorted((row[0] for row in ROWS), key=repr)


@pytest.mark.parametrize("name", [*ANNOTATION_OPERATORS, *dict(STAGES)])
def test_passthrough_columns_are_unchanged_and_not_duplicated(results, name):
    result = results[name, "odd"].result()
    assert len(set(result.column_names)) == result.num_columns
    assert all(
        result[column].to_pylist() == [[(column, 1)]] * result.num_rows
        for column in INTERNAL_COLUMN_NAMES
    )


@pytest.mark.parametrize(
    ("name", "n_dropped"),
    [
        ("language_id", 5),
        ("exact_dedup", 4),
        ("simhash_near_dedup", 4),
        ("decontamination", 2),
    ],
)
def test_filtering_stages_only_drop_rows(results, docs, name, n_dropped):
    result = results[name, "odd"].result()
    assert (result.column_names, result.num_rows) == (
        docs.columns,
        len(ROWS) - n_dropped,
    )
    assert set(
        zip(*(result[column].to_pylist() for column in ("doc_id", "text", "lang")))
    ) <= set(ROWS)
