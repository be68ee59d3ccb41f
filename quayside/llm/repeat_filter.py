"""A blocked Bloom filter of hashes that occur more than once.

It is built from a pair of filters, ``seen`` and ``repeated``, in which all bits of a hash lie in one 64-bit word.
Pairs are merged word by word: a bit is repeated if it is repeated in either pair or seen in both. Each task
shuffles the words it updated to the task that owns their shard, at most once per batch regardless of skew, so no
machine holds all of ``seen``. The sparse ``repeated`` filter is then OR-folded to a bounded size, which can add
false positives but never false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from quayside.llm.frames import make_batch_udf, map_batches
from quayside.llm.texts import to_list_array, mix_hash

MAX_FILTER_BYTES = 128 * 1024 * 1024

_HASHES_PER_WORD = 4
_BITS_PER_HASH = 6
_MAX_SHARD_WORDS = 1 << 20
_MIN_SHARDS = 16
_FILTER_COLUMNS = ("word_nos", "seen", "repeated")


def _merged(
    word_indices: np.ndarray, seen: np.ndarray, repeated: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge sparse filter pairs into one entry per word index, sorted in ascending order."""
    order = np.argsort(word_indices)
    word_indices = word_indices[order]
    seen = seen[order]
    repeated = repeated[order]
    stride = 1
    while len(
        targets := np.flatnonzero(word_indices[stride:] == word_indices[:-stride])
        + stride
    ):
        repeated[targets] |= (
            repeated[targets - stride] | seen[targets] & seen[targets - stride]
        )
        seen[targets] |= seen[targets - stride]
        stride *= 2
    last_in_group = np.flatnonzero(np.diff(word_indices, append=-1))
    return word_indices[last_in_group], seen[last_in_group], repeated[last_in_group]


@dataclass(frozen=True)
class _FilterLayout:
    """The filter size and shard size in words, and the number of words folded into one. All are powers of two."""

    n_words: int
    shard_words: int
    fold: int

    @classmethod
    def sized(cls, n_hashes: int, max_bytes: int) -> _FilterLayout:
        n_words = max(1 << (n_hashes // _HASHES_PER_WORD).bit_length(), _MIN_SHARDS)
        fold_factor = 1 << ((n_words - 1) // max(max_bytes // 8, 1)).bit_length()
        return cls(
            n_words,
            max(min(n_words // _MIN_SHARDS, _MAX_SHARD_WORDS), fold_factor),
            fold_factor,
        )

    def address(self, hashes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index of each hash and its bitmask within that word."""
        values = hashes.to_numpy()
        masks = np.bitwise_or.reduce(
            [1 << (values >> 6 * i & 63) for i in range(_BITS_PER_HASH)]
        )
        return mix_hash(values.view(np.uint64)).view(np.int64) % self.n_words, masks

    def insert(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a partial filter pair for each batch of hashes, as one sparse row per shard."""
        for batch in batches:
            word_indices, masks = self.address(batch[0])
            columns = _merged(word_indices, masks, np.zeros_like(masks))
            shards, starts = np.unique(
                columns[0] // self.shard_words, return_index=True
            )
            offsets = np.append(starts, len(columns[0]))
            yield pa.record_batch(
                [shards, *(to_list_array(offsets, column) for column in columns)],
                ["shard", *_FILTER_COLUMNS],
            )

    def merge_shard(
        self, key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Merge one shard's rows incrementally and yield its folded ``repeated`` words."""
        seen, repeated = np.zeros((2, self.shard_words), np.int64)
        for batch in batches:
            word_indices, new_seen, new_repeated = _merged(
                *(batch[name].flatten().to_numpy() for name in _FILTER_COLUMNS)
            )
            local_indices = word_indices % self.shard_words
            repeated[local_indices] |= new_repeated | seen[local_indices] & new_seen
            seen[local_indices] |= new_seen
        folded = np.bitwise_or.reduce(repeated.reshape(-1, self.fold), axis=1)
        yield pa.record_batch({"shard": [key[0].as_py()], "words": [folded.tobytes()]})


def build_duplicate_filter(
    hashes: DataFrame, n_hashes: int, max_bytes: int = MAX_FILTER_BYTES
) -> Callable[[Column], Column]:
    """Scan one column of about ``n_hashes`` 64-bit hashes and return a predicate that is true for all duplicates.

    The predicate broadcasts at most ``max_bytes``. Its false positive rate is about 1% or less,
    provided that limit allows two bits per row and two bytes per duplicated hash.
    """
    layout = _FilterLayout.sized(n_hashes, max_bytes)
    spark = hashes.sparkSession

    def merge_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return layout.merge_shard(key, batches)

    partial_filters = map_batches(
        hashes,
        layout.insert,
        "shard bigint, "
        + ", ".join(f"{name} array<bigint>" for name in _FILTER_COLUMNS),
    )
    words = np.zeros(
        (layout.n_words // layout.shard_words, layout.shard_words // layout.fold),
        np.int64,
    )
    for row in (
        partial_filters.groupBy("shard")
        .applyInArrow(merge_shard, "shard bigint, words binary")
        .collect()
    ):
        words[row.shard] = np.frombuffer(row.words, np.int64)
    broadcast_filter = spark.sparkContext.broadcast(words.ravel())

    def might_be_duplicate(values: pa.Array) -> pa.Array:
        word_indices, masks = layout.address(values)
        return pa.array(
            broadcast_filter.value[word_indices // layout.fold] & masks == masks
        )

    return make_batch_udf(spark, might_be_duplicate, "boolean")
