"""SentencePiece encoding (streaming Viterbi search) and decoding for unigram and BPE models.

The ``sentencepiece`` package is only used to load the model and normalise text. If no piece contains a given pair
of adjacent characters, all search paths must converge there, so text is split at those boundaries and the result
for each segment is cached. User-defined pieces stay intact: BPE never merges them, and unigram strongly prefers them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quayside.llm.frames import make_batch_udf, make_text_udf, with_struct_fields
from quayside.llm.segments import (
    SegmentCache,
    byte_pairs,
    pack_ids,
    build_byte_pair_mask,
)
from quayside.llm.texts import (
    TextBatch,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
)
from quayside.llm.viterbi import MergeSearch, UnigramSearch
from quayside.llm.vocabularies import read_vocabulary

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_SYMBOL = "▁"
_ROWS_PER_BATCH = 512
_SLICE_BYTES = 1024 * 1024
# Unigram score of a user-defined piece, per byte after the first.
_USER_DEFINED_BONUS = 0.1

# Field numbers and enum values from the model's protobuf schema.
_PIECES, _TRAINER = 1, 2
_PIECE_TYPE, _NORMAL, _USER_DEFINED, _UNUSED = 3, 1, 4, 5
_MODEL_TYPE, _UNIGRAM, _BYTE_PAIR = 3, 1, 2
_SPACE_AS_SUFFIX = 24


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field, read_varint()
        else:
            size = read_varint() if wire_type == 2 else 8 if wire_type == 1 else 4
            pos += size
            yield field, message[pos - size : pos]


class SentencePieceModel:
    """A SentencePiece model, serialised as its file contents. Each worker builds the lookup tables once."""

    def __init__(self, content: bytes) -> None:
        fields = list(_fields(content))
        trainer_spec = dict(
            _fields(b"".join(value for field, value in fields if field == _TRAINER))
        )
        self._content = content
        self._model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        self._types = [
            dict(_fields(value)).get(_PIECE_TYPE, _NORMAL)
            for field, value in fields
            if field == _PIECES
        ]
        if self._model_type not in (_UNIGRAM, _BYTE_PAIR) or trainer_spec.get(
            _SPACE_AS_SUFFIX
        ):
            raise ValueError(
                "Only unigram and byte-pair models that mark the start of words are supported."
            )
        if _UNUSED in self._types:
            raise ValueError("Models with unused pieces are not supported.")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids."""
        normalised = TextBatch.of(
            pa.array(
                [self._processor.normalize(text) for text in texts.to_pylist()],
                pa.string(),
            )
        )
        ids = self._memo.encode(
            normalised, self._separable[byte_pairs(normalised.byte_values)]
        )
        if self._byte_ids:
            return ids
        # Without byte fallback, consecutive unknown characters collapse into a single id.
        values = ids.values.to_numpy()
        offsets = ids.offsets.to_numpy()
        is_unknown = values == self._processor.unk_id()
        keep_mask = np.concatenate(
            [[True], ~(is_unknown[1:] & is_unknown[:-1]), [True]]
        )
        keep_mask[offsets] = True
        keep_indices = np.flatnonzero(keep_mask[: len(values)])
        return to_list_array(
            np.searchsorted(keep_indices, offsets), values[keep_indices]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to text."""
        values = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (values >= 0) & (values < len(self._types)),
            values,
            self._processor.unk_id(),
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        surfaces = TextBatch.of(self._surfaces.take(valid_ids))
        # Start each text at its first visible piece, skipping the dummy prefix space added during encoding.
        visible_indices = np.append(
            np.flatnonzero(self._shows_at_start[valid_ids]), len(valid_ids)
        )
        first_visible = visible_indices[np.searchsorted(visible_indices, offsets[:-1])]
        starts = (
            surfaces.offsets[first_visible]
            + np.append(self._has_added_space[valid_ids], False)[first_visible]
        )
        byte_ranges = zip(starts.tolist(), surfaces.offsets[offsets[1:]].tolist())
        return pa.array(
            [
                surfaces.data[start:end].decode(errors="replace")
                for start, end in byte_ranges
            ],
            pa.string(),
        )

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def _pieces(self) -> list[str]:
        return self._processor.id_to_piece(list(range(len(self._types))))

    @cached_property
    def _ids(self) -> dict[str, int]:
        return {
            piece: idx
            for idx, piece in enumerate(self._pieces)
            if self._types[idx] in (_NORMAL, _USER_DEFINED)
        }

    @cached_property
    def _byte_ids(self) -> dict[int, int]:
        return {
            int(piece[1:-1], 16): idx
            for idx, piece in enumerate(self._pieces)
            if self._processor.is_byte(idx)
        }

    @cached_property
    def _separable(self) -> np.ndarray:
        """Mask of byte pairs that are safe to split: they span a character boundary and occur in no piece."""
        is_char_boundary = np.arange(1 << 16) & 0xC0 != 0x80
        return is_char_boundary & ~build_byte_pair_mask(self._ids)

    @cached_property
    def _memo(self) -> SegmentCache:
        search = self._search()
        packed_ids = {piece: pack_ids([idx]) for piece, idx in self._ids.items()}

        def tokenise(segment: str) -> bytes:
            return b"".join(
                [
                    packed_ids.get(piece) or self._fallback(piece)
                    for run in search(segment)
                    for piece in run
                ]
            )

        return SegmentCache(
            lambda segments: pa.array([*map(tokenise, segments)], pa.large_binary())
        )

    def _search(self) -> Callable[[str], Iterator[list[str]]]:
        """Build the search function for this model type, which yields a segment's pieces in runs."""
        user_pieces = sorted(
            (
                piece
                for piece, idx in self._ids.items()
                if self._types[idx] == _USER_DEFINED
            ),
            reverse=True,
        )
        scores = {
            piece: self._processor.get_score(idx)
            for piece, idx in self._ids.items()
            if self._types[idx] == _NORMAL
        }
        if self._model_type == _UNIGRAM:
            bonuses = {
                piece: _USER_DEFINED_BONUS * (len(piece.encode()) - 1)
                for piece in user_pieces
            }
            return UnigramSearch(scores | bonuses).commits
        # The descending sort makes the regex try each piece before its prefixes, so the longest match wins.
        search = MergeSearch(scores)
        pattern = re.compile(f"({'|'.join(map(re.escape, user_pieces))})")

        def search_with_user_pieces(segment: str) -> Iterator[list[str]]:
            for idx, part in enumerate(pattern.split(segment)):
                yield from [[part]] if idx % 2 else search.commits(part)

        return search_with_user_pieces if user_pieces else search.commits

    def _fallback(self, character: str) -> bytes:
        """Return the packed ids for an out-of-vocabulary character."""
        if self._byte_ids:
            return pack_ids([self._byte_ids[byte] for byte in character.encode()])
        return pack_ids([self._processor.unk_id()])

    @cached_property
    def _surfaces(self) -> pa.Array:
        """The surface form of each id as bytes; empty for control ids."""
        surfaces = {
            idx: piece.replace(_SPACE_SYMBOL, " ").encode()
            for piece, idx in self._ids.items()
        }
        surfaces |= {idx: bytes([byte]) for byte, idx in self._byte_ids.items()}
        surfaces[self._processor.unk_id()] = self._processor.decode(
            [self._processor.unk_id()]
        ).encode()
        return pa.array(
            [surfaces.get(idx, b"") for idx in range(len(self._types))],
            pa.large_binary(),
        )

    @cached_property
    def _shows_at_start(self) -> np.ndarray:
        keeps_leading_spaces = self._processor.normalize(
            " a"
        ) != self._processor.normalize("a")
        is_blank = np.array(
            [
                piece == _SPACE_SYMBOL and not keeps_leading_spaces
                for piece in self._pieces
            ]
        )
        return (pc.binary_length(self._surfaces).to_numpy() > 0) & ~is_blank

    @cached_property
    def _has_added_space(self) -> np.ndarray:
        adds_dummy_prefix = self._processor.normalize("a").startswith(_SPACE_SYMBOL)
        return np.array(
            [
                adds_dummy_prefix and piece.startswith(_SPACE_SYMBOL)
                for piece in self._pieces
            ]
        )


def encode_pieces(
    docs: DataFrame,
    model_path: str | None = None,
    text_col: str = "text",
    verify: bool = False,
) -> DataFrame:
    """Tokenise each text and add ``piece_ids`` and ``n_pieces``. The ids match the ``sentencepiece`` package.

    With ``verify``, the ids are decoded in the same task, and ``round_trip`` reports whether the result equals
    the input. It is false if normalisation changes the text or the text contains U+2581, the space symbol.
    Rows are encoded independently, so duplicates are preserved. Null or empty text produces no ids.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(
        SentencePieceModel(read_vocabulary(model_path, DEFAULT_MODEL))
    )

    def encode(texts: pa.Array) -> pa.Array:
        ids = model.value.encode(texts)
        verify_fields = (
            {"round_trip": pc.equal(model.value.decode(ids), texts)} if verify else {}
        )
        return to_struct_array(
            piece_ids=ids,
            n_pieces=ids.value_lengths().cast(pa.int64()),
            **verify_fields,
        )

    result_schema = "piece_ids array<int>, n_pieces bigint" + (
        ", round_trip boolean" if verify else ""
    )
    return with_struct_fields(
        docs, make_text_udf(spark, encode, result_schema, _SLICE_BYTES)(text_col)
    )


def decode_pieces(
    df: DataFrame, model_path: str | None = None, ids_col: str = "piece_ids"
) -> DataFrame:
    """Decode each list of piece ids into a new ``decoded_text`` column.

    A null or empty list decodes to an empty string. Null and out-of-vocabulary ids decode as the unknown
    piece, and byte pieces that are not valid UTF-8 decode as U+FFFD.
    """
    spark = df.sparkSession
    model = spark.sparkContext.broadcast(
        SentencePieceModel(read_vocabulary(model_path, DEFAULT_MODEL))
    )

    def split_batch(ids: pa.Array) -> Iterator[slice]:
        return (
            slice(start, start + _ROWS_PER_BATCH)
            for start in range(0, len(ids), _ROWS_PER_BATCH)
        )

    decode_udf = make_batch_udf(
        spark, lambda ids: model.value.decode(ids), "string", split_batch
    )
    return df.withColumn("decoded_text", decode_udf(F.col(ids_col)))
