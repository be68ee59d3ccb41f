"""Tests for streaming Viterbi encoding and round-trip decoding, with ``sentencepiece`` as the reference."""

import struct
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from quayside.llm import segments, viterbi
from quayside.llm.sentence_pieces import (
    DEFAULT_MODEL,
    SentencePieceModel,
    decode_pieces,
    encode_pieces,
)
from quayside.llm.vocabularies import read_vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, make_docs, collect_by_doc_id, random_text
from tests.support.builders import make_df

FRAGMENTS = [
    " ",
    "  ",
    " " * 17,
    "a",
    "b",
    "ab",
    "the",
    "ing",
    "=",
    "-" * 9,
    "\n",
    "▁",
    "<s>",
    "é",
    "漢",
    "🙂",
    "0",
]
FRAGMENTS += ["<sep>", "<se", "p>", "[x]", "!"]
USER_DEFINED_PIECES = [
    (piece, 0, 4) for piece in ("<sep>", "<sep>!", "▁[x]", "bthe", "🙂漢")
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=40).map(
        "".join
    ),
    min_size=1,
)


def build_unigram_model(scores, extra_type=1):
    """Build a serialized unigram model with no byte-fallback pieces."""
    pieces = [
        ("<unk>", 0, 2),
        ("<s>", 0, 3),
        ("zz", -9, extra_type),
        *((piece, score, 1) for piece, score in scores),
    ]
    return serialize_pieces(pieces)


def serialize_pieces(pieces):
    """Serialize (piece, score, type) tuples to protobuf bytes that can be appended to any model."""
    serialized = b""
    for piece, score, piece_type in pieces:
        entry = (
            bytes([0x0A, len(piece.encode())])
            + piece.encode()
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        serialized += bytes([0x0A, len(entry)]) + entry
    return serialized


@pytest.fixture(
    scope="module",
    params=["byte pair", "unigram", "byte pair, user-defined", "unigram, user-defined"],
)
def both(request):
    scores = [
        ("▁", -3),
        ("a", -2),
        ("b", -2.5),
        ("aa", -4),
        ("ab", -3),
        ("ba", -3),
        ("▁a", -4.25),
        ("abab", -6.5),
    ]
    model_proto = (
        build_unigram_model(scores)
        if "unigram" in request.param
        else read_vocabulary(None, DEFAULT_MODEL)
    )
    if "user-defined" in request.param:
        model_proto += serialize_pieces(USER_DEFINED_PIECES)
    return SentencePieceModel(model_proto), SentencePieceProcessor(
        model_proto=model_proto
    )


@settings(deadline=None, max_examples=200)
@given(TEXTS)
def test_encode_and_decode_match_sentencepiece(both, texts):
    model, reference = both
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert model.decode(ids).to_pylist() == [
        reference.decode(row) if row else "" for row in ids.to_pylist()
    ]


def test_resetting_full_caches_does_not_change_ids(both, monkeypatch):
    monkeypatch.setattr(viterbi, "_MAX_REMEMBERED", 7)
    monkeypatch.setattr(segments, "_MAX_REMEMBERED", 5)
    model, reference = both
    for text in (random_text(1, 200), random_text(2, 200, "ab"), "abba" * 3000):
        assert model.encode(pa.array([text])).to_pylist() == [reference.encode(text)]


def test_segment_hash_collisions_do_not_change_ids(monkeypatch):
    monkeypatch.setattr(segments, "_SLOT_BITS", 2)
    model_proto = read_vocabulary(None, DEFAULT_MODEL)
    texts = [random_text(1, 300), random_text(2, 300, "ab"), "", "a" * 99]
    model = SentencePieceModel(model_proto)
    expected = SentencePieceProcessor(model_proto=model_proto).encode(texts)
    assert [model.encode(pa.array(texts)).to_pylist() for _ in range(3)] == [
        expected
    ] * 3


def reference_bpe_merge(text, scores):
    symbols = list(text)
    while merges := [
        (-scores[a + b], index)
        for index, (a, b) in enumerate(pairwise(symbols))
        if a + b in scores
    ]:
        _, index = min(merges)
        symbols[index] += symbols.pop(index + 1)
    return symbols


@settings(deadline=None, max_examples=1000)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=4), st.integers(-3, 0), min_size=4
    ),
    st.integers(),
)
def test_merge_search_matches_reference_bpe_for_tied_and_unordered_scores(scores, seed):
    text = random_text(seed, 20, "ab").replace(" ", "", 15)
    actual = [
        piece for chunk in viterbi.MergeSearch(scores).commits(text) for piece in chunk
    ]
    assert actual == reference_bpe_merge(text, scores)


@pytest.mark.parametrize("search", [viterbi.UnigramSearch, viterbi.MergeSearch])
def test_commits_pieces_incrementally_for_text_without_whitespace(search):
    chunks = list(
        search(
            {"a": -3, "b": -3, "c": -3, "ab": -1, "bc": -2, "ca": -4, "abc": -1.5}
        ).commits("abc" * 5000)
    )
    assert [piece for chunk in chunks for piece in chunk] == ["abc"] * 5000
    assert max(map(len, chunks)) <= 3


def test_encode_decode_round_trip_in_spark(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " two  spaces ",
        "x" * 50_000,
        "the sign ▁ reads as a space",
    ]
    result_df = decode_pieces(encode_pieces(make_docs(spark, texts), verify=True))
    expected = [
        ((text or "").replace("▁", " "), "▁" not in (text or "")) for text in texts
    ]
    assert collect_by_doc_id(result_df, "decoded_text", "round_trip") == expected


def test_decode_handles_null_special_and_out_of_range_ids(spark):
    id_lists = [None, [], [1, 264, 2], [264, None, -5, 99_999], [258, 264]]
    result_df = decode_pieces(
        make_df(spark, list(enumerate(id_lists)), "doc_id INT, piece_ids ARRAY<INT>")
    )
    assert collect_by_doc_id(result_df, "decoded_text") == [
        "",
        "",
        "a",
        "a" + " ⁇ " * 3,
        "\ufffd a",
    ]


def test_rejects_model_with_unsupported_piece_type():
    with pytest.raises(ValueError, match="unused"):
        SentencePieceModel(build_unigram_model([("a", -1)], extra_type=5))


@pytest.mark.parametrize("score", [-0.2, -0.01, 0.04, 0.1, 0.14, 0.16])
def test_user_defined_piece_scoring_matches_sentencepiece(score):
    model_proto = build_unigram_model([("▁", -1), ("é", score)]) + serialize_pieces(
        [("éé", 0, 4)]
    )
    expected = SentencePieceProcessor(model_proto=model_proto).encode(["éé"])
    assert (
        SentencePieceModel(model_proto).encode(pa.array(["éé"])).to_pylist() == expected
    )
