"""Text batches stored as flat arrays, for vectorised word splitting and hashing without a per-word Python loop."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 * 1024 * 1024

# Character classes. Terms consist of the classes up to and including DIGIT.
LOWER, UPPER, MARK, DIGIT, SPACE, SENTENCE_MARK, SYMBOL, OTHER = KINDS = range(8)
_CHAR_CLASS_BY_CATEGORY = {
    "L": LOWER,
    "M": MARK,
    "N": DIGIT,
    "Z": SPACE,
    "P": SYMBOL,
    "S": SYMBOL,
    "C": OTHER,
}
_SENTENCE_PUNCTUATION = ".,;:!?'\"()-¡¿«»‘’“”–—…、。！，？"
_ASSIGNED_PLANES = 4

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table that maps each byte value to 1 if it matches the pattern and 0 otherwise."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NOT_WHITESPACE = byte_class(rb"[^\x20\x09-\x0D]")
_UTF8_CONTINUATION_BYTES = byte_class(rb"[\x80-\xBF]")


@cache
def _char_class_table() -> np.ndarray:
    categories = map(unicodedata.category, map(chr, range(_ASSIGNED_PLANES << 16)))
    table = np.fromiter(
        (
            UPPER if category == "Lu" else _CHAR_CLASS_BY_CATEGORY[category[0]]
            for category in categories
        ),
        np.uint8,
    )
    table[0x09:0x0E] = SPACE
    table[[ord(char) for char in _SENTENCE_PUNCTUATION]] = SENTENCE_MARK
    return table


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: the start of each item, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the indices covered by any of the ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def find_runs(mask: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of runs of true values, splitting runs at each of the ``breaks``."""
    is_boundary = np.ones(len(mask) + 1, bool)
    is_boundary[1:-1] = mask[1:] != mask[:-1]
    is_boundary[breaks] = True
    boundaries = np.flatnonzero(is_boundary)
    true_runs = np.flatnonzero(mask[boundaries[:-1]])
    return boundaries[true_runs], boundaries[true_runs + 1]


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to unsigned 64-bit values."""
    product = values * _HASH_MULTIPLIER
    return product ^ (product >> np.uint64(29))


def sequence_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Hash the n-gram of ``length`` words at each start."""
    hashes = word_hashes[starts]
    for step in range(1, length):
        hashes = mix_hash(hashes) + word_hashes[step:][starts]
    return hashes


def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide counts element-wise, treating a zero denominator as 1 so that 0 / 0 gives 0."""
    return numerator / np.maximum(denominator, 1)


def grouped_max(n_groups: int, group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the maximum value in each of ``n_groups`` groups, with a lower bound of 0."""
    maxima = np.zeros(n_groups, values.dtype)
    np.maximum.at(maxima, group_ids, values)
    return maxima


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array with one field per keyword argument."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of whole texts of at most ``max_bytes``. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


@dataclass(frozen=True)
class TextBatch:
    """A batch of texts stored as concatenated UTF-8 bytes, with ``offsets`` marking the text boundaries."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBatch:
        """Create a batch from a string or binary array, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def byte_values(self) -> np.ndarray:
        """The data as a ``uint8`` array."""
        return np.frombuffer(self.data, np.uint8)

    @property
    def code_points(self) -> np.ndarray:
        """The Unicode code points of all texts as a ``uint32`` array."""
        return np.frombuffer(self.data.decode().encode("utf-32-le"), np.uint32)

    @cached_property
    def kinds(self) -> np.ndarray:
        """For each byte, the class of the character it belongs to."""
        char_classes = _char_class_table().take(self.code_points, mode="clip")
        next_char_indices = self._continuations - np.arange(len(self._continuations))
        return np.insert(
            char_classes, next_char_indices, char_classes[next_char_indices - 1]
        )

    @property
    def in_term(self) -> np.ndarray:
        """Mask of the bytes that belong to a letter, combining mark or digit in any script."""
        return self.kinds <= DIGIT

    @cached_property
    def _continuations(self) -> np.ndarray:
        return np.flatnonzero(self.mask(_UTF8_CONTINUATION_BYTES))

    def ascii_lower(self) -> TextBatch:
        """Lowercase ASCII letters only, which leaves the offsets unchanged."""
        return TextBatch(self.data.lower(), self.offsets)

    def mask(self, byte_table: bytes) -> np.ndarray:
        """Return a mask of the bytes that match a :func:`byte_class` table."""
        return np.frombuffer(self.data.translate(byte_table), bool)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by the mask in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def kind_counts(self) -> np.ndarray:
        """Return a matrix of character counts with one row per character class and one column per text."""
        char_classes = np.where(
            self.mask(_UTF8_CONTINUATION_BYTES), len(KINDS), self.kinds
        )
        flat_indices = char_classes + (np.arange(len(self)) * (len(KINDS) + 1)).repeat(
            np.diff(self.offsets)
        )
        return (
            np.bincount(flat_indices, minlength=len(self) * (len(KINDS) + 1))
            .reshape(len(self), -1)
            .T[:-1]
        )

    def characters_before(
        self, byte_offsets: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert batch-wide byte offsets to code point offsets from the start of each text."""
        starts = self.offsets[text_indices]
        n_continuations = np.searchsorted(
            self._continuations, byte_offsets
        ) - np.searchsorted(self._continuations, starts)
        return byte_offsets - starts - n_continuations

    def cut(self, byte_offsets: np.ndarray) -> pa.Array:
        """Return a zero-copy binary array of the bytes between consecutive offsets."""
        buffers = [
            None,
            pa.py_buffer(byte_offsets.astype(np.int64, copy=False)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)

    def without(self, starts: np.ndarray, ends: np.ndarray) -> TextBatch:
        """Return the texts with the given byte ranges removed. Ranges must be sorted, disjoint and each within one text."""
        kept_ranges = zip([0, *ends.tolist()], [*starts.tolist(), len(self.data)])
        removed_before = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return TextBatch(
            b"".join(self.data[start:end] for start, end in kept_ranges),
            self.offsets - removed_before,
        )

    def to_arrow(self) -> pa.Array:
        """Convert the batch to an Arrow string array."""
        return self.cut(self.offsets).cast(pa.string())

    def words(self, word_bytes: bytes | np.ndarray = NOT_WHITESPACE) -> WordSpans:
        """Split the texts into maximal runs of the bytes selected by a :func:`byte_class` table or a mask."""
        starts, ends = find_runs(
            self.mask(word_bytes) if isinstance(word_bytes, bytes) else word_bytes,
            self.offsets,
        )
        return WordSpans(self, starts, ends, np.searchsorted(starts, self.offsets))

    def terms(self) -> WordSpans:
        """Split the texts into maximal runs of :attr:`in_term` bytes."""
        return self.words(self.in_term)


@dataclass(frozen=True)
class WordSpans:
    """The byte ranges of all words, indexed across the batch. The words of text ``n`` start at index ``bounds[n]``."""

    texts: TextBatch
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def text_nos(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    @cached_property
    def spellings(self) -> pa.Array:
        """The bytes of each word."""
        byte_offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.texts.data)
        )
        return self.texts.cut(byte_offsets).take(np.arange(0, 2 * len(self), 2))

    @cached_property
    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """The dictionary encoding of the words: the distinct values and each word's index into them."""
        encoded = self.spellings.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    @cached_property
    def lower_vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """The :attr:`vocabulary` as lowercase strings."""
        dictionary, codes = self.vocabulary
        encoded = pc.utf8_lower(dictionary.cast(pa.string())).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()[codes]

    def outside(self, starts: np.ndarray, ends: np.ndarray) -> WordSpans:
        """Return the words that do not overlap any of the byte ranges."""
        overlaps = coverage_mask(
            len(self),
            np.searchsorted(self.ends, starts, "right"),
            np.searchsorted(self.starts, ends),
        )
        keep_indices = np.flatnonzero(~overlaps)
        return WordSpans(
            self.texts,
            self.starts[keep_indices],
            self.ends[keep_indices],
            np.searchsorted(keep_indices, self.bounds),
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.text_nos, values, len(self.texts))

    def tally(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group words by text and 32-bit code, returning the text index, code and count of each group."""
        pairs, counts = np.unique(self.text_nos << 32 | codes, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, counts

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        dictionary, codes = self.vocabulary
        distinct_words = dictionary.to_numpy(zero_copy_only=False)
        return np.array(
            [xxhash.xxh64_intdigest(word, seed) for word in distinct_words], np.uint64
        )[codes]

    def joined(self) -> tuple[bytes, np.ndarray]:
        """Return all words joined by single spaces and padded with one at each end, plus the offsets of the spaces."""
        all_words = pa.LargeListArray.from_arrays([0, len(self)], self.spellings)
        line = pc.binary_join(all_words, pa.scalar(b" ", pa.large_binary()))[0].as_py()
        return b" " + line + b" ", lengths_to_offsets(self.ends - self.starts + 1)

    def spans(self, word_mask: np.ndarray) -> pa.ListArray:
        """Return the runs of selected words in each text, with schema :data:`SPANS_SCHEMA`."""
        run_starts, run_ends = find_runs(word_mask, self.bounds)
        text_indices = self.text_nos[run_starts]
        spans = to_struct_array(
            start=self.texts.characters_before(self.starts[run_starts], text_indices),
            end=self.texts.characters_before(self.ends[run_ends - 1], text_indices),
            first_word=run_starts - self.bounds[text_indices],
            n_words=run_ends - run_starts,
        )
        return to_list_array(np.searchsorted(run_starts, self.bounds), spans)


# Spans within a text. Positions are zero-based; start and end (exclusive) are code point offsets.
SPANS_SCHEMA = (
    "array<struct<start: bigint, end: bigint, first_word: bigint, n_words: bigint>>"
)
