"""Built-in jobs, each of which applies one operator to the tables in a directory and returns per-document results.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic) and ``benchmark``
(item_id, text), each stored as ``<name>.parquet``. The classifier jobs flag documents excluded from training as
``held_out``, so that accuracy can be evaluated on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import settings
from quayside.llm import identifiers
from quayside.llm.decontamination import Decontaminator
from quayside.llm.exact import exact_duplicate_groups
from quayside.llm.language import LanguageModel
from quayside.llm.pii import Sanitiser
from quayside.llm.quality import QualityModel
from quayside.llm.sentence_pieces import encode_pieces
from quayside.llm.simhash import SimHash
from quayside.llm.substrings import SubstringDedup
from quayside.llm.token_files import TokenFileStore
from quayside.llm.toxicity import ToxicityModel
from quayside.sources.tables import escape_glob, table_path
from quayside.storage import Storage

NEAR_DUPLICATES = SimHash(shingle_words=3, radius=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(escape_glob(table_path(data_dir, name)))


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether the id's CRC32 assigns the document to ``fold``; false for a null id."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _select_predictions(
    scored_df: DataFrame, score_col: str, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col(score_col) >= threshold).cast("int")
    return scored_df.select(
        "doc_id",
        held_out,
        F.col(score_col).alias("score"),
        predicted.alias("predicted"),
    )


def _listed(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on the three quarters of the documents that are not held out."""
    return LanguageModel.fit(docs.where(~_is_held_out(4, 2)))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hex SimHash and the lowest id in its connected component (Hamming distance <= 2)."""
    components_df = NEAR_DUPLICATES.components(_texts(spark, data_dir))
    return components_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its group of exact duplicates, ignoring whitespace."""
    return exact_duplicate_groups(_texts(spark, data_dir))


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether decoding them restores the text."""
    return encode_pieces(_texts(spark, data_dir), verify=True).drop("text")


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, with a digest of the matched item ids."""
    annotated_df = Decontaminator(read_table(spark, data_dir, "benchmark")).annotate(
        _texts(spark, data_dir)
    )
    return annotated_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's identifier counts and digest, plus all PII spans, including sensitive terms."""
    sanitised_df = Sanitiser().sanitise(_texts(spark, data_dir))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span.kind.isin(*kinds))

    return sanitised_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in identifiers.IDENTIFIER_TYPES
        ),
        F.sha2(_listed(filter_spans(*identifiers.IDENTIFIER_TYPES)), 256).alias(
            "base_sha256"
        ),
        _listed(F.col("pii_spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality (threshold 0.7), holding out a quarter."""
    docs = _texts(spark, data_dir)
    held_out = _is_held_out(4, 2)
    model = QualityModel.fit(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return _select_predictions(model.score(docs), "quality_score", held_out, 0.7)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's most likely language and its probability, holding out a quarter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    predictions_df = train_language_model(docs).identify(docs)
    return predictions_df.select(
        "doc_id", _is_held_out(4, 2), "lang_pred", F.col("lang_score").alias("score")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20 or more words; report each document's removed word count and a digest of the rest."""
    deduplicated_df = SubstringDedup(window_words=20).remove_repeats(
        _texts(spark, data_dir)
    )
    normalised_text = F.trim(F.regexp_replace("kept_text", r"[\x20\x09-\x0D]+", " "))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files in the shared directory, then read them back and report on each document."""
    output_dir = Storage(spark).new_folder(settings.get_shared_dir(spark), "tokens")
    records_df = TokenFileStore.write(_texts(spark, data_dir), output_dir).read(
        packed=True
    )
    return records_df.selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) div 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic (threshold 0.5), holding out a fifth."""
    docs = _texts(spark, data_dir)
    held_out = _is_held_out(5, 0)
    model = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return _select_predictions(model.score(docs), "toxicity_score", held_out, 0.5)


JOBS = (
    near_duplicates,
    exact_duplicates,
    sentence_pieces,
    contamination,
    personal_data,
    quality_scores,
    languages,
    repeated_passages,
    token_records,
    toxicity_scores,
)
