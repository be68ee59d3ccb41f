"""Exact substring deduplication using difference-cover anchors (Burkhardt and Kärkkäinen, 2003).

A difference cover is a set of residues such that every residue is the difference of two members. For any two
identical windows, some common shift smaller than the period aligns both with cover positions. It is therefore enough
to hash short anchors at those positions, as identical windows always share one. Only repeated anchors are extended
to their surrounding passages. Identical passages are deduplicated, and the remaining windows are compared by 96-bit
hash. With a trillion distinct windows, the probability of any collision is below 1 in 100,000.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.frames import (
    checkpoint_and_clean_shuffle,
    map_slices,
    make_text_udf,
    text_of,
    unique_column_name,
    with_struct_fields,
)
from quayside.llm.texts import (
    SPANS_SCHEMA,
    TextBatch,
    WordSpans,
    to_struct_array,
    coverage_mask,
    find_runs,
    sequence_hashes,
)

# A perfect difference set for each period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

# Shorter anchors would often match by chance, which does not affect the result but wastes work.
_MIN_ANCHOR_WORDS = 8
# Hash collisions likewise only cost time. With a trillion anchors, about 1 in 280 collides at this width.
_ANCHOR_BITS = 48
_DOCUMENT_KEY = ["id", "variant"]
_RESULT_SCHEMA = (
    f"n_words bigint, n_removed bigint, kept_text string, removed_spans {SPANS_SCHEMA}"
)


def _word_positions(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's position in its text and the number of words remaining, including itself."""
    word_indices = np.arange(len(words))
    return (
        word_indices - words.bounds[:-1].repeat(words.counts),
        words.bounds[1:].repeat(words.counts) - word_indices,
    )


def _positions_to_word_indices(words: WordSpans, positions: pa.ListArray) -> np.ndarray:
    """Convert per-text position lists to batch-wide word indices, treating null lists as empty."""
    return (
        words.bounds[:-1].repeat(positions.value_lengths().fill_null(0))
        + positions.flatten().to_numpy()
    )


def _window_hashes(
    words: WordSpans, starts: np.ndarray, n_words: int, seed: int, n_bits: int
) -> np.ndarray:
    """Hash the window at each start, keeping the top ``n_bits``. The zeroed low bits compress away in a shuffle."""
    return sequence_hashes(words.hashes(seed), starts, n_words).view(np.int64) & (
        -1 << (64 - n_bits)
    )


def _occurrence_schema(content_schema: str) -> str:
    """Return the schema for :func:`_build_occurrences`. Columns that vary per row are adjacent, which compresses best."""
    return f"id bigint, variant int, {content_schema}, position int"


def _build_occurrences(
    batch: pa.RecordBatch,
    words: WordSpans,
    word_indices: np.ndarray,
    **content: np.ndarray,
) -> dict[str, np.ndarray]:
    """Build columns with the document key and position of each given word, plus the ``content`` starting there."""
    text_indices = words.text_nos[word_indices]
    positions = (word_indices - words.bounds[text_indices]).astype(np.int32)
    return (
        {name: batch[name].to_numpy()[text_indices] for name in _DOCUMENT_KEY}
        | content
        | {"position": positions}
    )


def _first_occurrences(occurrences: DataFrame, *content_cols: str) -> DataFrame:
    """Deduplicate on ``content_cols``, keeping the earliest occurrence."""
    first = F.min(F.struct(*_DOCUMENT_KEY, "position")).alias("first")
    return (
        occurrences.groupBy(*content_cols).agg(first).select(*content_cols, "first.*")
    )


def _collect_positions_by_document(
    occurrences: DataFrame, output_col: str
) -> DataFrame:
    return occurrences.groupBy(_DOCUMENT_KEY).agg(
        F.collect_list("position").alias(output_col)
    )


@dataclass(frozen=True)
class SubstringDedup:
    """Removes every word covered by a window of ``window_words`` words that also occurs earlier in the input.

    Words are delimited by ASCII whitespace. Occurrences are ordered by integer id, then by start position
    within the text; different texts with the same id are ordered by hash.
    """

    window_words: int = 20

    def __post_init__(self) -> None:
        if self.window_words < 1:
            raise ValueError("A window needs at least one word.")

    @property
    def period(self) -> int:
        """The period of the sparsest cover whose anchors meet the minimum length, or 1 if none does."""
        return max(
            period
            for period in DIFFERENCE_COVERS
            if period <= max(self.window_words + 1 - _MIN_ANCHOR_WORDS, 1)
        )

    @property
    def anchor_words(self) -> int:
        """The maximum anchor length that fits in a window at every shift."""
        return self.window_words - self.period + 1

    def remove_repeats(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Add ``n_words``, ``n_removed``, ``removed_spans`` and ``kept_text``, the original text minus those spans.

        Null text is treated as empty. Duplicate rows count as one document and get the same result.
        Rows with a null id cannot be ordered, so they keep all their text and do not affect other rows.
        """
        key_cols = F.col(id_col).cast("bigint").alias("id"), F.hash(text_col).alias(
            "variant"
        )
        texts = docs.select(*key_cols, text_of(text_col).alias("text")).where(
            "id IS NOT NULL"
        )

        # An anchor's shuffle partition depends on its slice, so sort to make the slices deterministic on task retry.
        sorted_texts = texts.sortWithinPartitions(*_DOCUMENT_KEY)
        anchors = map_slices(
            sorted_texts,
            self._anchors,
            _occurrence_schema("known boolean, anchor bigint"),
        )
        is_shared = F.col("known") | (
            F.count("*").over(Window.partitionBy("anchor")) > 1
        )
        shared_anchors = checkpoint_and_clean_shuffle(
            _collect_positions_by_document(
                anchors.withColumn("shared", is_shared).where("shared"), "anchors"
            )
        )

        # This join feeds both the search and the result. Spark reuses the shuffle only if both read the same rows and
        # columns, so the search blanks the texts it does not need instead of filtering them out.
        joined_df = docs.select(*key_cols, F.struct("*").alias("row")).join(
            shared_anchors, _DOCUMENT_KEY, "left"
        )
        marks_col = unique_column_name(docs, "_marks")
        candidate_text = text_of(F.when(F.isnotnull(marks_col), F.col(text_col))).alias(
            "text"
        )
        anchored_df = joined_df.select(
            "row.*", F.col("anchors").alias(marks_col)
        ).select(*key_cols, candidate_text, F.col(marks_col).alias("anchors"))
        first_windows = self._first_windows(anchored_df)
        if len(docs.columns) > 2:
            # Extra columns require a separate shuffle, so clean up the search's shuffle files first.
            first_windows = checkpoint_and_clean_shuffle(first_windows)

        joined_df = joined_df.join(first_windows, _DOCUMENT_KEY, "left")
        joined_df = joined_df.select(
            "row.*", F.struct("anchors", "firsts").alias(marks_col)
        )
        dedup_udf = make_text_udf(docs.sparkSession, self._cut, _RESULT_SCHEMA)
        return with_struct_fields(
            joined_df,
            dedup_udf(
                text_col, F.col(marks_col)["anchors"], F.col(marks_col)["firsts"]
            ),
        ).drop(marks_col)

    def _first_windows(self, anchored_df: DataFrame) -> DataFrame:
        """Return ``firsts`` per document: positions of windows around shared ``anchors`` with no earlier occurrence."""
        # Every occurrence of a repeated window lies in a passage, so only passages need deduplicating.
        passages = _first_occurrences(
            map_slices(anchored_df, self._passages, _occurrence_schema("text string")),
            "text",
        )
        windows = map_slices(
            passages, self._windows, _occurrence_schema("low bigint, high bigint")
        )
        # Repartition first: map-side aggregation would sort rows by hash, and they compress better in document order.
        return _collect_positions_by_document(
            _first_occurrences(windows.repartition("high"), "high", "low"), "firsts"
        )

    def _anchors(self, batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        """Hash the anchors, flagging those that repeat within the slice as ``known`` to be shared.

        Only the first occurrence needs comparing with other slices, so the rest are salted to avoid hot keys.
        """
        words = TextBatch.of(batch["text"]).words()
        positions, remaining = _word_positions(words)
        on_cover = np.isin(positions % self.period, DIFFERENCE_COVERS[self.period])
        starts = np.flatnonzero(
            on_cover
            & (remaining >= self.anchor_words)
            & (positions + remaining >= self.window_words)
        )
        anchors = _window_hashes(
            words, starts, self.anchor_words, seed=0, n_bits=_ANCHOR_BITS
        )
        _, first_indices, inverse, counts = np.unique(
            anchors, return_index=True, return_inverse=True, return_counts=True
        )
        salts = np.arange(len(anchors)) - first_indices[inverse]
        return _build_occurrences(
            batch, words, starts, known=counts[inverse] > 1, anchor=anchors ^ salts
        )

    def _extended(self, words: WordSpans, anchors: pa.ListArray) -> np.ndarray:
        """Return a mask of the words that start a window containing one of the anchors."""
        positions, remaining = _word_positions(words)
        anchor_indices = _positions_to_word_indices(words, anchors)
        lookback = np.minimum(positions[anchor_indices], self.period - 1)
        return coverage_mask(
            len(words), anchor_indices - lookback, anchor_indices + 1
        ) & (remaining >= self.window_words)

    def _passages(self, batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        """Extract the text covered by each run of consecutive windows that contain a shared anchor."""
        batch = batch.filter(batch["anchors"].is_valid())
        words = TextBatch.of(batch["text"]).words()
        run_starts, run_ends = find_runs(
            self._extended(words, batch["anchors"]), words.bounds
        )
        byte_ranges = zip(
            words.starts[run_starts].tolist(),
            words.ends[run_ends + self.window_words - 2].tolist(),
        )
        passages = pa.array(
            [words.texts.data[start:end] for start, end in byte_ranges], pa.string()
        )
        return _build_occurrences(batch, words, run_starts, text=passages)

    def _windows(self, passages: pa.RecordBatch) -> dict[str, np.ndarray]:
        """Hash the windows, emitting only the earliest occurrence of each per slice to avoid hot keys."""
        passages = passages.sort_by(
            [(name, "ascending") for name in (*_DOCUMENT_KEY, "position")]
        )
        words = TextBatch.of(passages["text"]).words()
        starts = np.flatnonzero(_word_positions(words)[1] >= self.window_words)
        high = _window_hashes(words, starts, self.window_words, seed=1, n_bits=64)
        low = _window_hashes(words, starts, self.window_words, seed=2, n_bits=32)
        windows = _build_occurrences(passages, words, starts, low=low, high=high)
        windows["position"] += passages["position"].to_numpy()[words.text_nos[starts]]
        _, first_indices, inverse = np.unique(
            high, return_index=True, return_inverse=True
        )
        is_duplicate = (first_indices[inverse] < np.arange(len(high))) & (
            low == low[first_indices[inverse]]
        )
        return {name: values[~is_duplicate] for name, values in windows.items()}

    def _cut(
        self, strings: pa.Array, anchors: pa.ListArray, first_positions: pa.ListArray
    ) -> pa.Array:
        texts = TextBatch.of(strings)
        words = texts.words()
        is_duplicate = self._extended(words, anchors)
        is_duplicate[_positions_to_word_indices(words, first_positions)] = False
        duplicate_starts = np.flatnonzero(is_duplicate)
        is_removed = coverage_mask(
            len(words), duplicate_starts, duplicate_starts + self.window_words
        )

        # Remove each passage together with its trailing whitespace.
        run_starts, run_ends = find_runs(is_removed, words.bounds)
        byte_ends = np.minimum(
            np.append(words.starts, len(texts.data))[run_ends],
            texts.offsets[words.text_nos[run_starts] + 1],
        )
        return to_struct_array(
            n_words=words.counts,
            n_removed=words.total(is_removed).astype(np.int64),
            kept_text=texts.without(words.starts[run_starts], byte_ends).to_arrow(),
            removed_spans=words.spans(is_removed),
        )
