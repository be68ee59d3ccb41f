"""Encode text as token ids with the ``tokenizers`` package."""

from __future__ import annotations

import json
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from quayside.llm.segments import (
    SegmentCache,
    byte_pairs,
    pack_ids,
    build_byte_pair_mask,
)
from quayside.llm.texts import TextBatch, byte_class, lengths_to_offsets

_SEGMENTS_PER_CALL = 512
_WHITESPACE = byte_class(rb"[\x20\x09-\x0D]")
_VISIBLE = byte_class(rb"[\x21-\x7E]")
_ALPHANUMERIC = byte_class(rb"[0-9A-Za-z]")
_PUNCTUATION = byte_class(rb"[!-/:-@\[-`{-~]")
# UTF-8 lead bytes of U+00C0 to U+07FF, a range that contains no whitespace.
_TWO_BYTE_LEAD = byte_class(rb"[\xC3-\xDF]")


def _uses_byte_level_pretokenizer(spec: dict) -> bool:
    """Return whether the tokenizer splits on the standard byte-level regex, with no options that need wider context."""
    pre_tokenizer = spec["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or spec["normalizer"]
            or spec["model"].get("dropout")
        )
        and not any(
            token[option]
            for token in spec["added_tokens"]
            for option in ("lstrip", "rstrip", "single_word")
        )
    )


class TokenEncoder:
    """A tokenizer without truncation or padding, serialised as its file contents and loaded once per worker.

    A byte-level tokenizer never merges a word with the following whitespace or punctuation, so each distinct word is
    encoded once and cached. This gives the same ids several times faster. Other tokenizers encode whole texts.
    """

    def __init__(self, content: bytes) -> None:
        spec = json.loads(content)
        self._content = content
        self._added_tokens = [token["content"] for token in spec["added_tokens"]]
        self._by_word = _uses_byte_level_pretokenizer(spec)

    @cached_property
    def largest_id(self) -> int:
        """The largest id in the vocabulary."""
        return max(self._tokenizer.get_vocab().values())

    def encode(self, strings: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids, without adding special tokens."""
        if not self._by_word:
            return pa.array(
                map(self._tokenise, strings.to_pylist()), pa.list_(pa.int32())
            )
        texts = TextBatch.of(strings)
        ends_visible_char = texts.mask(_VISIBLE) | np.roll(
            texts.mask(_TWO_BYTE_LEAD), 1
        )
        can_split = ends_visible_char[:-1] & texts.mask(_WHITESPACE)[1:]
        can_split |= texts.mask(_ALPHANUMERIC)[:-1] & texts.mask(_PUNCTUATION)[1:]
        can_split[can_split] = ~self._inside_added_token[
            byte_pairs(texts.byte_values)[can_split]
        ]
        return self._memo.encode(texts, can_split)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _inside_added_token(self) -> np.ndarray:
        return build_byte_pair_mask(self._added_tokens)

    @cached_property
    def _memo(self) -> SegmentCache:
        return SegmentCache(self._tokenise_segments)

    def _tokenise_segments(self, segments: list[str]) -> pa.LargeBinaryArray:
        """Return the packed ids of each segment. Segments are batched per call but still encoded independently."""
        ids, counts = [], []
        for batch in batched(segments, _SEGMENTS_PER_CALL):
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
            counts += np.bincount(
                np.array(encoded.word_ids, np.intp), minlength=len(batch)
            ).tolist()
        packed = TextBatch(pack_ids(ids), 4 * lengths_to_offsets(counts))
        return packed.cut(packed.offsets)

    def _tokenise(self, text: str) -> list[int]:
        # Encode one text at a time: the batch API would start a thread per core in every Spark worker.
        return self._tokenizer.encode(text, add_special_tokens=False).ids
