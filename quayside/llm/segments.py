"""Segment-level tokenisation with caching, to avoid re-tokenising repeated words."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.texts import TextBatch, to_list_array, concat_ranges, mix_hash

_MAX_REMEMBERED = 500_000
_MAX_REMEMBERED_BYTES = 48
_SLOT_BITS = 22
_PLACE_FACTORS = np.random.default_rng(0).integers(
    2**64, size=_MAX_REMEMBERED_BYTES, dtype=np.uint64
)


def pack_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids into the binary format that :class:`SegmentCache` expects from its tokenizer."""
    return array("i", ids).tobytes()


class SegmentCache:
    """A bounded cache of tokenizer results, keyed by segment. Tokens must not span segment boundaries.

    ``tokenise`` returns the packed ids for each segment in a list. Results are stored in flat arrays, indexed by a
    direct-mapped hash table whose slots point to their latest entry. Lookups compare the full segment, so a hash
    collision only causes a cache miss.
    """

    def __init__(self, tokenise: Callable[[list[str]], pa.LargeBinaryArray]) -> None:
        self._tokenise = tokenise
        self._forget()

    def encode(self, texts: TextBatch, split_mask: np.ndarray) -> pa.ListArray:
        """Return each text's token ids. ``split_mask`` flags whether each byte after the first starts a segment."""
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[1:-1] = split_mask
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = texts.cut(boundaries).dictionary_encode()
        ids = TextBatch.of(self._packed_ids(segments.dictionary).take(segments.indices))
        return to_list_array(
            ids.offsets[np.searchsorted(boundaries, texts.offsets)] // 4,
            np.frombuffer(ids.data, np.int32),
        )

    def _forget(self) -> None:
        # Unused slots point to an empty sentinel entry, which never matches a segment.
        self._segments = self._ids = pa.array([b""], pa.large_binary())
        self._entry_nos = np.zeros(1 << _SLOT_BITS, np.int32)

    def _packed_ids(self, segments: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        slots = _hash_slots(TextBatch.of(segments))
        entry_indices = self._entry_nos[slots]
        is_miss = pc.not_equal(self._segments.take(entry_indices), segments)
        computed_ids = self._tokenise(
            segments.filter(is_miss)
            .cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        packed = pc.replace_with_mask(
            self._ids.take(entry_indices), is_miss, computed_ids
        )

        is_cacheable = pc.less_equal(pc.binary_length(segments), _MAX_REMEMBERED_BYTES)
        insert_indices = np.flatnonzero(pc.and_(is_miss, is_cacheable))
        if len(self._segments) + len(insert_indices) > _MAX_REMEMBERED:
            # Clear the cache and repopulate it from the current batch, which should include the frequent segments.
            self._forget()
            insert_indices = np.flatnonzero(is_cacheable)[:_MAX_REMEMBERED]
        self._entry_nos[slots[insert_indices]] = len(self._segments) + np.arange(
            len(insert_indices)
        )
        self._segments = pa.concat_arrays(
            [self._segments, segments.take(insert_indices)]
        )
        self._ids = pa.concat_arrays([self._ids, packed.take(insert_indices)])
        return packed


def _hash_slots(segments: TextBatch) -> np.ndarray:
    """Return the hash table slot of each segment. Segments must be non-empty."""
    positions = concat_ranges(
        np.zeros(len(segments), np.int64), np.diff(segments.offsets)
    )
    weighted_bytes = _PLACE_FACTORS.take(positions, mode="clip") * segments.byte_values
    return (
        mix_hash(np.add.reduceat(weighted_bytes, segments.offsets[:-1]))
        >> 64 - _SLOT_BITS
    ).astype(np.intp)


def byte_pairs(values: np.ndarray) -> np.ndarray:
    """Encode each pair of adjacent bytes as a 16-bit integer."""
    return values[:-1].astype(np.uint16) << 8 | values[1:]


def build_byte_pair_mask(strings: Iterable[str]) -> np.ndarray:
    """Return a boolean mask, indexed by :func:`byte_pairs` value, of the pairs that occur in any of the strings."""
    # 0xFF is a safe separator because it never appears in UTF-8.
    values = np.frombuffer(
        b"\xff".join(string.encode() for string in strings), np.uint8
    )
    return np.bincount(byte_pairs(values), minlength=1 << 16) > 0
