"""Document quality scoring from simple text statistics, using an additive model whose lookup tables explain scores."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quayside.llm.additive import AdditiveModel, BoostingTrainer, Term
from quayside.llm.frames import sample_labelled_documents, make_text_udf
from quayside.llm.model_folders import ModelDirectory
from quayside.llm.texts import (
    DIGIT,
    LOWER,
    MARK,
    OTHER,
    SENTENCE_MARK,
    SYMBOL,
    UPPER,
    TextBatch,
    WordSpans,
    matrix_to_list_array,
    byte_class,
    grouped_max,
    mix_hash,
    sequence_hashes,
    safe_divide,
)

_NON_NEWLINE_BYTES = byte_class(rb"[^\r\n]")
_PHRASE_WORDS = 5
_SLICE_BYTES = 1024 * 1024


def _character_statistics(texts: TextBatch) -> dict[str, np.ndarray]:
    counts = texts.kind_counts()
    n_characters = counts.sum(0)
    n_letters = counts[[LOWER, UPPER, MARK]].sum(0)
    return {
        "letters": safe_divide(n_letters, n_characters),
        "capitals": safe_divide(counts[UPPER], n_letters),
        "digits": safe_divide(counts[DIGIT], n_characters),
        "sentence_marks": safe_divide(counts[SENTENCE_MARK], n_characters),
        "symbols": safe_divide(counts[SYMBOL] + counts[OTHER], n_characters),
    }


def _word_statistics(words: WordSpans) -> dict[str, np.ndarray]:
    lengths = words.ends - words.starts
    mean_length = safe_divide(words.total(lengths), words.counts)
    return {
        "words": words.counts,
        "word_bytes": mean_length,
        "word_bytes_spread": safe_divide(
            words.total(np.abs(lengths - mean_length[words.text_nos])), words.counts
        ),
        "short_words": safe_divide(
            words.total((lengths <= 3) & (words.texts.kinds[words.starts] <= UPPER)),
            words.counts,
        ),
        "long_words": safe_divide(words.total(lengths > 20), words.counts),
        "words_opened_by_letter": safe_divide(
            words.total(words.texts.kinds[words.starts] <= UPPER), words.counts
        ),
    }


def _repetition_statistics(words: WordSpans) -> dict[str, np.ndarray]:
    n_texts = len(words.texts)
    codes = words.vocabulary[1]
    text_indices = words.text_nos
    distinct_word_text_indices, _, counts = words.tally(codes)
    is_consecutive_repeat = (codes[1:] == codes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )

    starts = np.flatnonzero(
        text_indices[_PHRASE_WORDS - 1 :] == text_indices[: 1 - _PHRASE_WORDS]
    )
    phrase_hashes = sequence_hashes(
        mix_hash((text_indices << 32 | codes).view(np.uint64)), starts, _PHRASE_WORDS
    )
    order = np.argsort(phrase_hashes)
    duplicate_starts = starts[order[1:][np.diff(phrase_hashes[order]) == 0]]
    return {
        "different_words": safe_divide(
            np.bincount(distinct_word_text_indices, minlength=n_texts), words.counts
        ),
        "commonest_word": safe_divide(
            grouped_max(n_texts, distinct_word_text_indices, counts), words.counts
        ),
        "echoed_words": safe_divide(
            np.bincount(text_indices[1:][is_consecutive_repeat], minlength=n_texts),
            words.counts,
        ),
        "repeated_phrases": safe_divide(
            np.bincount(text_indices[duplicate_starts], minlength=n_texts), words.counts
        ),
    }


def _line_statistics(lines: WordSpans, words: WordSpans) -> dict[str, np.ndarray]:
    n_distinct = np.bincount(
        lines.tally(lines.vocabulary[1])[0], minlength=len(lines.texts)
    )
    return {
        "words_per_line": safe_divide(words.counts, lines.counts),
        "repeated_lines": safe_divide(lines.counts - n_distinct, lines.counts),
        "finished_lines": safe_divide(
            lines.total(lines.texts.kinds[lines.ends - 1] == SENTENCE_MARK),
            lines.counts,
        ),
    }


def text_statistics(strings: pa.Array) -> dict[str, np.ndarray]:
    """Compute features keyed by name. Most are fractions of characters, words or lines; all are 0 for an empty text."""
    texts = TextBatch.of(strings)
    words = texts.words()
    word_features = _word_statistics(words) | _repetition_statistics(words)
    return (
        _character_statistics(texts)
        | word_features
        | _line_statistics(texts.words(_NON_NEWLINE_BYTES), words)
    )


def _feature_names() -> list[str]:
    return list(text_statistics(pa.array([""])))


def _feature_matrix(strings: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_statistics(strings).values()))


def _feature_lists(strings: pa.Array) -> pa.Array:
    return matrix_to_list_array(_feature_matrix(strings))


@dataclass(frozen=True)
class QualityModel:
    """An additive model over :func:`text_statistics` features. Its size is determined by the number of bins."""

    additive: AdditiveModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        id_col: str = "doc_id",
        text_col: str = "text",
        max_training_rows: int = 50_000,
        boosting: BoostingTrainer = BoostingTrainer(),
    ) -> QualityModel:
        """Fit the model on up to ``max_training_rows`` documents labelled 0 or 1, sampled by id hash.

        Other labels and null ids are ignored, and ids are deduplicated. If either class is missing, the model
        predicts a constant score.
        """
        sample_df = sample_labelled_documents(
            docs, labels, label_col, max_training_rows, id_col, text_col
        )
        features_udf = make_text_udf(
            docs.sparkSession, _feature_lists, "array<double>", _SLICE_BYTES
        )
        training_data = (
            sample_df.select("draw", "label", features_udf("text").alias("features"))
            .toArrow()
            .sort_by("draw")
        )
        return cls(
            boosting.fit(
                np.array(list(training_data["features"].to_numpy())),
                training_data["label"].to_numpy(),
            )
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a directory, which must be new or empty."""
        ModelDirectory.new(spark, folder, "quality").write(
            feature_names=_feature_names(), **self.additive.to_arrays()
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> QualityModel:
        """Load a model written by :meth:`save`. Raises ValueError if it was fitted on different features."""
        arrays = ModelDirectory(spark, folder, "quality").read()
        if arrays["feature_names"].tolist() != _feature_names():
            raise ValueError(
                f"The model in {folder} was fitted on other text statistics."
            )
        return cls(AdditiveModel.from_arrays(arrays))

    @property
    def tables(self) -> dict[tuple[str, ...], Term]:
        """The learned lookup tables, keyed by their feature names."""
        names = _feature_names()
        return {
            tuple(names[feature] for feature in term.features): term
            for term in self.additive.terms
        }

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``quality_score``, the probability of label 1, computed from the text only.

        Null texts are treated as empty. Rows are scored independently, so duplicates are preserved.
        """
        score_udf = make_text_udf(
            docs.sparkSession, self._scores, "double", _SLICE_BYTES
        )
        return docs.withColumn("quality_score", score_udf(text_col))

    def _scores(self, strings: pa.Array) -> pa.Array:
        return pa.array(self.additive.probabilities(_feature_matrix(strings)))
