"""Detect benchmark questions and answers in a corpus, using an Aho-Corasick automaton and one scan per text.

Documents and benchmark items are both tokenised into words: runs of ASCII letters, digits and non-ASCII characters,
with A to Z lowercased. The automaton indexes every word n-gram of every item. It scans the normalised text, and its
matches are mapped back to word indices and then to offsets in the original text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.frames import (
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
    byte_class,
    coverage_mask,
)
from quayside.operators.pinning import checkpoint

_WORD_BYTES = byte_class(rb"[0-9a-z\x80-\xFF]")
_SCAN_RESULT_SCHEMA = f"struct<n_words: bigint, n_hit: bigint, item_ids: array<string>, hit_spans: {SPANS_SCHEMA}>"


def _tokenise_words(texts: pa.Array) -> WordSpans:
    return TextBatch.of(texts).ascii_lower().words(_WORD_BYTES)


class _BenchmarkScanner:
    """Scans texts for benchmark items. Items are broadcast as text, and each worker builds the automaton once."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        self._item_ids = items["item_id"].to_pylist()
        self._texts = items["text"].to_pylist()
        self._window_words = window_words

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Map each space-padded n-gram to its word count and the ids of the items that contain it."""
        words = _tokenise_words(pa.array(self._texts, pa.string()))
        joined_text, space_offsets = words.joined()
        item_ids_by_ngram = defaultdict(set)
        for item_id, first_word, n_words in zip(
            self._item_ids, words.bounds.tolist(), words.counts.tolist()
        ):
            if ngram_size := min(n_words, self._window_words):
                for start in range(first_word, first_word + n_words - ngram_size + 1):
                    item_ids_by_ngram[
                        joined_text[
                            space_offsets[start] : space_offsets[start + ngram_size] + 1
                        ]
                    ].add(item_id)
        automaton = ahocorasick.Automaton()
        for ngram, item_ids in item_ids_by_ngram.items():
            automaton.add_word(
                ngram.decode("latin-1"),
                (ngram.count(b" ") - 1, tuple(item_ids - {None})),
            )
        automaton.make_automaton()
        return automaton

    def scan(
        self, texts: pa.Array, previous_results: pa.StructArray | None = None
    ) -> pa.Array:
        """Return the matches in each text, merged with any ``previous_results`` from other benchmark shards."""
        words = _tokenise_words(texts)
        joined_text, space_offsets = words.joined()
        matches = (
            list(self._automaton.iter(joined_text.decode("latin-1")))
            if len(self._automaton)
            else []
        )
        ends = np.searchsorted(space_offsets, [end for end, _ in matches])
        starts = ends - np.array(
            [ngram_size for _, (ngram_size, _) in matches], np.int64
        )
        # All texts in the slice are concatenated, so discard matches that cross a text boundary.
        valid_indices = np.flatnonzero(
            words.text_nos[starts] == words.text_nos[ends - 1]
        )
        is_hit = coverage_mask(len(words), starts[valid_indices], ends[valid_indices])
        item_ids = [set() for _ in range(len(texts))]
        for match_index, text_index in zip(
            valid_indices.tolist(), words.text_nos[starts[valid_indices]].tolist()
        ):
            item_ids[text_index].update(matches[match_index][1][1])

        if previous_results is not None:
            spans = previous_results.field("hit_spans")
            starts = (
                words.bounds[:-1].repeat(spans.value_lengths())
                + spans.flatten().field("first_word").to_numpy()
            )
            is_hit |= coverage_mask(
                len(words), starts, starts + spans.flatten().field("n_words").to_numpy()
            )
            item_ids = list(
                map(set.union, item_ids, previous_results.field("item_ids").to_pylist())
            )
        return to_struct_array(
            n_words=words.counts,
            n_hit=pc.cast(words.total(is_hit), pa.int64()),
            item_ids=pa.array(
                [sorted(matched_ids) for matched_ids in item_ids], pa.list_(pa.string())
            ),
            hit_spans=words.spans(is_hit),
        )


@dataclass(frozen=True)
class Decontaminator:
    """Checks documents for n-gram overlap with ``benchmark``, treating each of ``text_cols`` as a separate text.

    An item shorter than ``window_words`` words forms a single n-gram, and an item with no words matches nothing.
    Items with a null id produce hits but are omitted from ``item_ids``, and duplicate items count once. A document
    is contaminated if it has at least one hit and matching n-grams cover at least ``min_percent`` of its words.

    The benchmark's size is checked before it is broadcast. An automaton needs about 500 times as much memory as its
    text, so a benchmark over ``max_benchmark_bytes`` is sharded and scanned sequentially, with the same result.
    """

    benchmark: DataFrame
    item_col: str = "item_id"
    text_cols: Sequence[str] = ("text",)
    window_words: int = 13
    min_percent: float = 5
    max_benchmark_bytes: int = 1024 * 1024

    def annotate(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``n_words``, ``n_hit``, ``item_ids`` (sorted strings), ``hit_spans`` and ``contaminated``.

        Rows are evaluated independently, so duplicates are preserved. Null or empty text is never contaminated.
        """
        scanned_df, result_col = self._with_findings(docs, text_col)
        return with_struct_fields(
            scanned_df,
            F.col(result_col).withField(
                "contaminated", self._is_contaminated(F.col(result_col))
            ),
        ).drop(result_col)

    def drop_contaminated(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Filter out contaminated rows, leaving the others unchanged."""
        scanned_df, result_col = self._with_findings(docs, text_col)
        return scanned_df.where(~self._is_contaminated(F.col(result_col))).drop(
            result_col
        )

    def _is_contaminated(self, scan_result: Column) -> Column:
        return (scan_result["n_hit"] > 0) & (
            100 * scan_result["n_hit"] >= self.min_percent * scan_result["n_words"]
        )

    def _with_findings(self, docs: DataFrame, text_col: str) -> tuple[DataFrame, str]:
        result_col = unique_column_name(docs, "_findings")
        shards = self._shares()
        scanned_df = docs.withColumn(
            result_col, self._scan(docs.sparkSession, next(shards), text_col)
        )
        for shard in shards:
            # Checkpoint between shards so that no task holds all the automata in memory at once.
            scanned_df = checkpoint(scanned_df).withColumn(
                result_col, self._scan(docs.sparkSession, shard, text_col, result_col)
            )
        return scanned_df, result_col

    def _shares(self) -> Iterator[pa.Table]:
        """Yield the benchmark items as one or more shards of up to roughly ``max_benchmark_bytes`` each."""
        texts = F.explode(F.array(*map(text_of, self.text_cols)))
        items = self.benchmark.select(
            F.col(self.item_col).cast("string").alias("item_id"), texts.alias("text")
        )
        n_bytes = (
            items.agg(
                F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
            ).first()[0]
            or 0
        )
        n_shards = n_bytes // self.max_benchmark_bytes + 1
        for shard_index in range(n_shards):
            yield items.where(
                F.pmod(F.xxhash64("item_id", "text"), n_shards) == shard_index
            ).distinct().toArrow()

    def _scan(self, spark: SparkSession, items: pa.Table, *columns: str) -> Column:
        scanner = spark.sparkContext.broadcast(
            _BenchmarkScanner(items, self.window_words)
        )
        return make_text_udf(
            spark, lambda *arrays: scanner.value.scan(*arrays), _SCAN_RESULT_SCHEMA
        )(*columns)
