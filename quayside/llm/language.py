"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.frames import (
    map_batches,
    make_text_udf,
    text_of,
    unique_column_name,
    with_struct_fields,
)
from quayside.llm.model_folders import ModelDirectory
from quayside.llm.texts import (
    MARK,
    UPPER,
    TextBatch,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    slices,
)

UNDETERMINED = "und"

_SLICE_BYTES = 256 * 1024
_LANGUAGES_PER_FLUSH = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes character n-grams of lower-cased words, up to length ``longest``, into ``2 ** bits`` buckets."""

    longest: int = 3
    bits: int = 17

    def counts(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text-by-bucket count matrix in CSR form: row offsets, bucket indices and counts.

        Words are separated and padded with single spaces, so no row is empty.
        """
        words = texts.words(texts.kinds <= MARK)
        lines = pc.binary_join(
            to_list_array(words.bounds, words.spellings.cast(pa.string())), " "
        )
        lines = pc.binary_join_element_wise("", pc.utf8_lower(lines), "", " ")
        code_points = TextBatch.of(lines).code_points
        lengths = pc.utf8_length(lines).to_numpy()
        row_keys = (
            np.arange(
                len(texts) + 1, dtype=np.min_scalar_type((len(texts) + 1) << self.bits)
            )
            << self.bits
        )
        char_row_keys = row_keys[:-1].repeat(lengths)
        ends = lengths_to_offsets(lengths)[1:]

        hashes = np.zeros(len(code_points), np.uint32)
        keys = []
        for shift in range(self.longest):
            hashes = (
                (hashes ^ hashes >> 15) + np.roll(code_points, -shift)
            ) * _HASH_MULTIPLIER
            if shift:
                # Assign n-grams that cross a text boundary to a trailing sentinel row, which is dropped below.
                char_row_keys[ends - np.minimum(shift, lengths)] = row_keys[-1]
            keys.append(char_row_keys | hashes >> 32 - self.bits)
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        offsets = np.searchsorted(unique_keys, row_keys)
        return (
            offsets,
            (unique_keys[: offsets[-1]] & (1 << self.bits) - 1).astype(np.intp),
            counts[: offsets[-1]],
        )

    def count_by_language(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate a partition's n-gram counts by language and bucket."""
        totals = defaultdict(lambda: np.zeros(1 << self.bits, np.int64))

        def flush() -> Iterator[pa.RecordBatch]:
            while totals:
                language, counts = totals.popitem()
                buckets = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(buckets)),
                        "bucket": buckets,
                        "n": counts[buckets],
                    }
                )

        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for chunk in slices(texts, _SLICE_BYTES):
                    np.add.at(
                        totals[language], *self.counts(TextBatch.of(texts[chunk]))[1:]
                    )
                if len(totals) >= _LANGUAGES_PER_FLUSH:
                    yield from flush()
        yield from flush()


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes classifier: alphabetically sorted ``languages``, log priors and per-bucket log probabilities."""

    ngrams: NgramHasher
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_col: str = "text",
        lang_col: str = "lang",
        ngrams: NgramHasher = NgramHasher(),
        smoothing: float = 0.1,
        max_languages: int = 256,
    ) -> LanguageModel:
        """Fit the model on all documents that have a language label. Duplicate rows are each counted.

        Model size is bounded by ``max_languages`` times the number of buckets. Raises ValueError for more languages.
        """
        labelled_df = docs.select(
            F.col(lang_col).cast("string").alias("lang"),
            text_of(text_col).alias("text"),
        )
        labelled_df = labelled_df.where(F.col("lang") != UNDETERMINED)
        doc_counts = dict(
            sorted(
                labelled_df.groupBy("lang").count().limit(max_languages + 1).collect()
            )
        )
        if len(doc_counts) > max_languages:
            raise ValueError(
                f"Column {lang_col} has more than {max_languages} languages."
            )

        languages = tuple(doc_counts)
        counts = np.full((len(doc_counts), 1 << ngrams.bits), smoothing)
        partial_counts = map_batches(
            labelled_df,
            ngrams.count_by_language,
            "lang string, bucket bigint, n bigint",
        )
        totals = (
            partial_counts.groupBy("lang", "bucket")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        language_indices = pc.index_in(
            totals["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        counts[language_indices, totals["bucket"].to_numpy()] += totals["n"].to_numpy()
        log_priors = np.log([n / sum(doc_counts.values()) for n in doc_counts.values()])
        return cls(
            ngrams,
            languages,
            log_priors,
            np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a directory, which must be new or empty."""
        ModelDirectory.new(spark, folder, "language").write(
            ngrams=[self.ngrams.longest, self.ngrams.bits],
            languages=self.languages,
            log_priors=self.log_priors,
            log_probabilities=self.log_probabilities,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        """Load a model written by :meth:`save`."""
        arrays = ModelDirectory(spark, folder, "language").read()
        ngrams = NgramHasher(*arrays["ngrams"].tolist())
        languages = tuple(arrays["languages"].tolist())
        return cls(ngrams, languages, arrays["log_priors"], arrays["log_probabilities"])

    def identify(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``lang_pred`` and its posterior probability, ``lang_score``. Ties are broken alphabetically.

        The posterior includes a uniform background class, so a text that matches no known language scores near 0.
        Null texts and texts without letters get ``und`` and 0, as do all texts if the model has no languages.
        Rows are classified independently, so duplicates are preserved.
        """
        return with_struct_fields(
            docs, self._verdict(docs, text_col), "lang_pred", "lang_score"
        )

    def keep_identified(
        self,
        docs: DataFrame,
        text_col: str = "text",
        wanted: Collection[str] | None = None,
        min_score: float = 0.5,
    ) -> DataFrame:
        """Filter to rows in a ``wanted`` language (default: any) that score at least ``min_score``, adding no columns.

        A model with no languages cannot classify, so it only drops texts without letters.
        """
        prediction_col = unique_column_name(docs, "_language")
        prediction = F.col(prediction_col)
        condition = prediction["has_letter"]
        if self.languages:
            is_wanted = prediction["lang_pred"].isin(
                list(self.languages if wanted is None else wanted)
            )
            condition &= is_wanted & (prediction["lang_score"] >= min_score)
        return (
            docs.withColumn(prediction_col, self._verdict(docs, text_col))
            .where(condition)
            .drop(prediction_col)
        )

    def _verdict(self, docs: DataFrame, text_col: str) -> Column:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        schema = "lang_pred string, lang_score double, has_letter boolean"
        predict_udf = make_text_udf(
            docs.sparkSession,
            lambda texts: broadcast_model.value._predict(texts),
            schema,
            _SLICE_BYTES,
        )
        return predict_udf(text_col)

    def _predict(self, strings: pa.Array) -> pa.Array:
        texts = TextBatch.of(strings)
        has_letter = texts.count(texts.kinds <= UPPER) > 0
        best_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            offsets, buckets, counts = self.ngrams.counts(texts)
            log_likelihoods = [
                np.add.reduceat(row[buckets] * counts, offsets[:-1])
                for row in self.log_probabilities
            ]
            log_joint = (np.column_stack(log_likelihoods) + self.log_priors)[has_letter]
            best_indices[has_letter] = log_joint.argmax(1)
            log_background = np.add.reduceat(counts, offsets[:-1])[has_letter] * np.log(
                0.5**self.ngrams.bits
            )
            log_evidence = np.logaddexp.reduce(
                np.column_stack([log_joint, log_background + self.log_priors.min()]),
                axis=1,
            )
            scores[has_letter] = np.exp(log_joint.max(1) - log_evidence)
        labels = pa.array([*self.languages, UNDETERMINED])
        return to_struct_array(
            lang_pred=labels.take(best_indices),
            lang_score=scores,
            has_letter=has_letter,
        )
