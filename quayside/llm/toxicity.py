"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

The lexicon is learned from the labels, so it covers the languages and slang of the corpus. A lexicon overfits the
documents it was learned from, so the training rows are split into folds and use out-of-fold features to avoid
target leakage. The trees are trained on all folds but one, which is held out for calibration.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.frames import (
    sample_labelled_documents,
    map_slices,
    make_text_udf,
    unique_column_name,
)
from quayside.llm.model_folders import ModelDirectory
from quayside.llm.texts import TextBatch, matrix_to_list_array
from quayside.llm.toxicity_features import (
    dense_features,
    lexicon_keys,
    deobfuscate_terms,
)
from quayside.operators.pinning import checkpoint
from quayside.sources.tables import escape_glob

_N_FOLDS = 5
_CALIBRATION_FOLD = 0
_MIN_TOXIC_DOCUMENTS = 3
# Additive smoothing: each key gets this many pseudo-documents at the base rate, so that rare keys have low weights.
_PRIOR_DOCUMENTS = 3
_TRAINING_ROWS_PER_TASK = 50_000
# Isotonic calibration produces many tied scores. Blending in the uncalibrated probability preserves the ranking.
_TIE_BREAK_WEIGHT = 1e-4


def _key_counts(batch: pa.RecordBatch) -> dict:
    """Compute the document frequency of each lexicon key per ``cell``, which encodes ``2 * fold + label``."""
    terms, _ = deobfuscate_terms(TextBatch.of(batch["text"]))
    vocabulary, codes = terms.lower_vocabulary
    variants = lexicon_keys(vocabulary)
    keys = pa.concat_arrays(variants).dictionary_encode()
    text_ids, codes, _ = terms.tally(codes)
    key_ids = keys.indices.to_numpy().reshape(len(variants), len(vocabulary))[:, codes]
    pairs, _ = np.unique(text_ids << 32 | key_ids, return_counts=True)
    pairs, counts = np.unique(
        batch["cell"].to_numpy()[pairs >> 32] << 32 | pairs & 0xFFFFFFFF,
        return_counts=True,
    )
    return {
        "key": keys.dictionary.take(pairs & 0xFFFFFFFF),
        "cell": pairs >> 32,
        "n": counts,
    }


@dataclass(frozen=True)
class Lexicon:
    """Terms and stems with weights in [0, 1]: one row per held-out fold, plus a final row fitted on all folds."""

    keys: pa.Array
    weights: np.ndarray

    @classmethod
    def learn(
        cls,
        sample: DataFrame,
        doc_counts: np.ndarray,
        known_terms: Collection[str],
        max_keys: int,
    ) -> Lexicon:
        """Weight keys by their toxic rate above the base rate. ``doc_counts`` counts the sample by fold and label."""
        cells_df = sample.selectExpr("text", "2 * fold + label AS cell")
        cell_sums = (
            F.sum(F.when(F.col("cell") == cell, F.col("n")).otherwise(0))
            for cell in range(doc_counts.size)
        )
        counts = map_slices(
            cells_df, _key_counts, "key string, cell bigint, n bigint"
        ).groupBy("key")
        counts = counts.agg(
            F.array(*cell_sums).alias("cells"),
            F.expr("sum(n * (cell % 2)) AS toxic"),
            F.sum("n"),
        )
        excess = F.col("toxic") - F.col("sum(n)") * (
            doc_counts[:, 1].sum() / doc_counts.sum()
        )
        candidates = counts.where(
            (F.col("toxic") >= _MIN_TOXIC_DOCUMENTS) & (excess > 0)
        )
        top_keys = (
            candidates.orderBy((excess / F.sqrt("sum(n)")).desc(), "key")
            .limit(max_keys)
            .toArrow()
        )

        def sum_out_of_fold(fold_counts: np.ndarray) -> np.ndarray:
            return fold_counts.sum(0) - np.concatenate(
                [fold_counts, np.zeros_like(fold_counts[:1])]
            )

        label_counts = sum_out_of_fold(doc_counts)
        base_rates = (label_counts[:, 1:] + 1) / (
            label_counts.sum(1, keepdims=True) + 2
        )
        doc_freqs = sum_out_of_fold(
            np.reshape(top_keys["cells"].to_pylist(), (-1, _N_FOLDS, 2)).swapaxes(0, 1)
        )
        n_toxic = doc_freqs[..., 1]
        n_total = doc_freqs.sum(-1)
        weights = (
            (n_toxic - base_rates * n_total)
            / (n_total + _PRIOR_DOCUMENTS)
            / (1 - base_rates)
        )
        weights = np.where(n_toxic >= _MIN_TOXIC_DOCUMENTS, weights.clip(0), 0)
        # Lookups use the first occurrence of a duplicate key, so known terms go first to override learned ones.
        keys = pa.array(
            [*map(str.lower, known_terms), *top_keys["key"].to_pylist()], pa.string()
        )
        return cls(
            keys, np.hstack([np.ones((_N_FOLDS + 1, len(known_terms))), weights])
        )

    def features(
        self, spark: SparkSession, text: Column, holdout_fold: Column
    ) -> Column:
        """Build the feature vector from weights that exclude ``holdout_fold``. A value of ``_N_FOLDS`` excludes none."""
        lexicon_bc = spark.sparkContext.broadcast((self.keys, self.weights))

        def compute(texts: pa.Array, folds: pa.Array) -> pa.Array:
            return matrix_to_list_array(
                dense_features(texts, *lexicon_bc.value, folds.to_numpy())
            )

        return array_to_vector(
            make_text_udf(spark, compute, "array<double>")(text, holdout_fold)
        ).alias("features")


def _with_margin(trees: GBTClassificationModel, df: DataFrame) -> DataFrame:
    return trees.transform(df).withColumn("margin", vector_to_array("rawPrediction")[1])


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. If either class was absent from training, it always predicts ``base_rate``."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        id_col: str = "doc_id",
        text_col: str = "text",
        known_terms: Collection[str] = (),
        max_training_rows: int = 20_000,
        max_lexicon_keys: int = 20_000,
        n_trees: int = 20,
        depth: int = 3,
    ) -> ToxicityModel:
        """Train on at most ``max_training_rows`` documents labelled 0 or 1, sampled by a hash of the id.

        Other labels and null ids are ignored, and ids are deduplicated. ``known_terms`` are added to the lexicon with
        weight 1. If either split would lack a class, all rows are used for both training and calibration.
        """
        sample = sample_labelled_documents(
            docs, labels, label_col, max_training_rows, id_col, text_col
        )
        # Assign duplicate texts to the same fold, or their terms would leak into each other's out-of-fold lexicon.
        sample = checkpoint(
            sample.withColumn("fold", F.pmod(F.xxhash64("text"), _N_FOLDS))
        )
        doc_counts = np.zeros((_N_FOLDS, 2), np.int64)
        for fold, label, n in sample.groupBy("fold", "label").count().collect():
            doc_counts[fold, label] = n
        base_rate = float((doc_counts[:, 1].sum() + 1) / (doc_counts.sum() + 2))
        if not doc_counts.sum(0).all():
            return cls(base_rate)

        lexicon = Lexicon.learn(sample, doc_counts, known_terms, max_lexicon_keys)
        df = sample.select(
            "draw",
            "fold",
            "label",
            lexicon.features(docs.sparkSession, F.col("text"), F.col("fold")),
        )
        # Boosting runs one Spark job per level of each tree, so keep this small dataset in few partitions.
        n_partitions = int(doc_counts.sum()) // _TRAINING_ROWS_PER_TASK + 1
        train_df = calibration_df = checkpoint(
            df.repartition(n_partitions).sortWithinPartitions("draw")
        )
        if (
            doc_counts[_CALIBRATION_FOLD].all()
            and np.delete(doc_counts, _CALIBRATION_FOLD, 0).sum(0).all()
        ):
            is_holdout = F.col("fold") == _CALIBRATION_FOLD
            train_df, calibration_df = train_df.where(~is_holdout), train_df.where(
                is_holdout
            )

        trees = GBTClassifier(
            maxIter=n_trees, maxDepth=depth, maxBins=128, stepSize=0.3, seed=0
        ).fit(train_df)
        calibrator = IsotonicRegression(featuresCol="margin", predictionCol="score")
        return cls(
            base_rate,
            lexicon,
            trees,
            calibrator.fit(_with_margin(trees, calibration_df)),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a directory that must be new or empty."""
        model_dir = ModelDirectory.new(spark, folder, "toxicity")
        arrays = {"base_rate": self.base_rate}
        if self.trees is not None:
            self.trees.save(f"{folder}/trees")
            self.calibration.save(f"{folder}/calibration")
            keys = TextBatch.of(self.lexicon.keys)
            arrays |= {
                "key_bytes": keys.byte_values,
                "key_offsets": keys.offsets,
                "weights": self.lexicon.weights,
            }
        model_dir.write(**arrays)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ToxicityModel:
        """Load a model written by :meth:`save`."""
        arrays = ModelDirectory(spark, folder, "toxicity").read()
        if "weights" not in arrays:
            return cls(float(arrays["base_rate"]))
        return cls(
            float(arrays["base_rate"]),
            Lexicon(
                TextBatch(
                    arrays["key_bytes"].tobytes(), arrays["key_offsets"]
                ).to_arrow(),
                arrays["weights"],
            ),
            GBTClassificationModel.load(escape_glob(f"{folder}/trees")),
            IsotonicRegressionModel.load(escape_glob(f"{folder}/calibration")),
        )

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``toxicity_score``, the calibrated probability of label 1, computed from the text alone.

        A null text is scored as an empty string. Rows are scored independently, so duplicates are preserved.
        """
        if self.trees is None:
            return docs.withColumn("toxicity_score", F.lit(self.base_rate))
        features = self.lexicon.features(
            docs.sparkSession, F.col(text_col), F.lit(_N_FOLDS)
        )
        scored = self.calibration.transform(
            _with_margin(self.trees, docs.select(F.struct("*").alias("row"), features))
        )
        score = (1 - _TIE_BREAK_WEIGHT) * F.col(
            "score"
        ) + _TIE_BREAK_WEIGHT * vector_to_array("probability")[1]
        tmp_col = unique_column_name(docs, "_score")
        return (
            scored.select("row.*", score.alias(tmp_col))
            .withColumn("toxicity_score", F.col(tmp_col))
            .drop(tmp_col)
        )
