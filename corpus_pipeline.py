"""Corpus pipeline: language ID, exact and near deduplication, decontamination and SentencePiece tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. The first four only filter rows, leaving the remaining rows and all their columns
unchanged. Every stage treats null text as empty and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside import settings
from quayside.llm.decontamination import Decontaminator
from quayside.llm.exact import drop_exact_duplicates
from quayside.llm.jobs import NEAR_DUPLICATES, train_language_model, read_table
from quayside.llm.sentence_pieces import encode_pieces
from quayside.sources.tables import escape_glob
from quayside.storage import Storage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose most likely language has a probability below 0.5.

    The model is trained on the input's ``lang`` labels. If there are none, only documents without letters are dropped.
    """
    return train_language_model(docs).keep_identified(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences. Keep the longest, then the lowest id (nulls last)."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each cluster of SimHash near-duplicates."""
    return NEAR_DUPLICATES.drop_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their content in the ``benchmark`` table in ``sf_dir``."""
    return Decontaminator(read_table(spark, sf_dir, "benchmark")).drop_contaminated(
        docs
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize ``text``, replacing it with ``piece_ids``, ``n_pieces`` and a ``round_trip`` decoding check."""
    return encode_pieces(docs, verify=True).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written to the shared directory and read back, so losing an executor recomputes at most
    part of one stage. Intermediate output is deleted as soon as the next stage completes.
    """
    storage = Storage(spark)
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        output_dir = storage.new_folder(settings.get_shared_dir(spark), name)
        result_df.write.parquet(output_dir)
        if previous_dir:
            storage.discard(previous_dir)
        docs = spark.read.schema(result_df.schema).parquet(escape_glob(output_dir))
        previous_dir = output_dir
    return docs
