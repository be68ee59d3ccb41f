"""Tests for token files: token ID ordering, shuffled reads and corruption detection."""

import io
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.llm.records import CorruptRecordError, encode_record, read_record
from quayside.llm.token_encoder import TokenEncoder
from quayside.llm.token_files import DEFAULT_TOKENIZER, TokenFileStore
from quayside.llm.vocabularies import read_vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs,
    random_text,
    make_docs_from_rows,
)

FRAGMENTS = [" ", "  ", "\n", "\u00a0", " ", "\x85", "\x1c"]
FRAGMENTS += ["'s", "'", "it", "9", ".", "é", "<|endoftext|>", "|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=30).map(
        "".join
    ),
    min_size=1,
)
ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, *(random_text(n, n * 7) for n in range(40))], -3),
    (99, "twice"),
    (99, "twice"),
    (None, "x"),
]


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def both(request):
    tokenizer_json = read_vocabulary(None, request.param)
    return TokenEncoder(tokenizer_json), Tokenizer.from_buffer(tokenizer_json)


@pytest.fixture(scope="module")
def written(strained_spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens") / "corpus [1] é"
    return TokenFileStore.write(
        make_docs_from_rows(strained_spark, ROWS[::-1]),
        str(output_dir),
        file_bytes=4000,
    )


@pytest.fixture(scope="module")
def sequences():
    tokenizer = Tokenizer.from_buffer(read_vocabulary(None, DEFAULT_TOKENIZER))
    return [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in ROWS
    ]


@settings(deadline=None, max_examples=200)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(both, texts):
    encoder, tokenizer = both
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_preserves_document_order_across_files(written, sequences):
    rows = sorted(written.read().collect(), key=lambda row: row.start)
    assert [(row.doc_id, row.ids) for row in rows] == sequences
    assert [row.start for row in rows] == list(
        accumulate((len(ids) for _, ids in sequences[:-1]), initial=0)
    )
    assert written.files().count() > 5


def test_read_shuffled_returns_each_record_once_and_is_deterministic_per_seed(
    written, sequences
):
    first_read, same_seed_read, other_seed_read = (
        [(row.doc_id, row.ids) for row in written.read_shuffled(seed).collect()]
        for seed in (1, 1, 2)
    )
    assert first_read == same_seed_read != other_seed_read
    assert sorted(first_read, key=repr) == sorted(sequences, key=repr)


def test_write_rejects_existing_output(spark, written):
    with pytest.raises(FileExistsError):
        TokenFileStore.write(make_docs(spark, ["a"]), written.folder)


@pytest.mark.parametrize("id_type", ["<u2", "<u4"])
def test_detects_bit_flip_or_truncation_at_any_offset(id_type):
    # The record is corrupted on purpose.
    record = encode_record(7, np.array([1, 65535, 0], id_type))
    doc_id, ids = read_record(io.BytesIO(record))
    assert (doc_id, ids.tolist()) == (7, [1, 65535, 0])
    for offset in range(len(record)):
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                read_record(io.BytesIO(corrupted))


def test_read_ignores_orphaned_task_files_and_fails_on_truncated_file(spark, tmp_path):
    store = TokenFileStore.write(make_docs(spark, ["a"]), str(tmp_path), end_id=70_000)
    (committed_file,) = (tmp_path / "records").iterdir()
    committed_file.with_name("part-0000000-00000-lost.rec").write_bytes(
        committed_file.read_bytes()
    )
    assert [row.ids for row in store.read().collect()] == [[64, 70_000]]
    committed_file.write_bytes(b"")
    with pytest.raises(Exception, match="CorruptRecordError"):
        store.read().collect()
