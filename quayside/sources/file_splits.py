"""Executor-side reading of CSV input splits (byte ranges), used by ``file_store``.

A line feed terminates a record if it is preceded by an even number of quotes. Given the quote parity at its start,
a split can therefore be read independently, even when quoted fields span lines. Each split owns the records that
start immediately after its line feeds.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem

from quayside.functions.csv_text import DELIMITERS, UNPARSEABLE_MARKER

COMPRESSED = (".gz", ".bz2", ".lz4", ".zst")
# A longer record marks its file as unreadable, so that an unclosed quote cannot exhaust a task's memory.
MAX_RECORD_BYTES = 256 * 1024 * 1024

_SMALL_FILE_BYTES = 256 * 1024
_CHUNK_BYTES = 4 * 1024 * 1024
_MIN_CHUNK_BYTES = 64 * 1024
# A record number stores the byte offset in these low bits and the part number in the remaining high bits.
_OFFSET_BITS = 43
_ANY_DELIMITER = "".join(DELIMITERS.values())
_FIELD = rf'(?:"(?:[^"]|"")*"|[^"\n{_ANY_DELIMITER}]*)'
_TIDY_RECORD = rf"\A\x{{FEFF}}?{_FIELD}(?:[{_ANY_DELIMITER}]{_FIELD})*\z"


class SourceChangedError(Exception):
    """A file was replaced or removed between two passes. A retry will see its current state."""


class _UnreadableFileError(Exception):
    """A file's content cannot be read as text. This error is not retryable."""


def count_quotes(file_system: FileSystem, split: dict) -> int:
    """Count the quotes in a split. Return 0 for a file's last split, since no other split depends on its count."""
    if split["end"] == split["size"]:
        return 0
    return sum(chunk.count(b'"') for _, chunk in _iter_chunks(file_system, split))


def read_small_file(file_system: FileSystem, split: dict) -> bytes | None:
    """Read a small file to cache with its split, so that it is fetched only once and can safely be overwritten."""
    if not split["end"] - split["start"] == split["size"] <= _SMALL_FILE_BYTES or split[
        "path"
    ].endswith(COMPRESSED):
        return None
    try:
        with file_system.open_input_file(split["path"]) as file:
            return file.read() if file.size() <= _SMALL_FILE_BYTES else None
    except PermissionError:
        return None


def read_split(file_system: FileSystem, split: dict) -> Iterator[pa.RecordBatch]:
    """Yield the records of a split. If it is unreadable, yield an unparseable record containing the error message."""

    def build_batch(offsets: np.ndarray, lines: pa.Array) -> pa.RecordBatch:
        part_base = split["part_no"] << _OFFSET_BITS
        zeros = np.zeros_like(offsets)
        key_columns = {
            "object_id": zeros + split["object_id"],
            "block_no": zeros + part_base + split["start"],
        }
        return pa.record_batch(
            key_columns | {"record_no": offsets + part_base, "line": lines}
        )

    try:
        for offsets, lines in _records(file_system, split):
            has_repeated_header = split["part_no"] > 0 and offsets[0] == 0
            yield build_batch(offsets, lines).slice(int(has_repeated_header))
    except (_UnreadableFileError, PermissionError) as error:
        yield build_batch(
            np.array([(1 << _OFFSET_BITS) - 1 - split["start"]]),
            pa.array([f"{UNPARSEABLE_MARKER}{error}"]),
        )


def _iter_chunks(file_system: FileSystem, split: dict) -> Iterator[tuple[int, bytes]]:
    """Yield a split's bytes as ``(offset, chunk)`` pairs, starting with a small chunk."""
    with file_system.open_input_file(split["path"]) as file:
        offset, chunk_size = split["start"], _MIN_CHUNK_BYTES
        while chunk := file.read_at(min(chunk_size, split["end"] - offset), offset):
            yield offset, chunk
            offset, chunk_size = offset + len(chunk), _CHUNK_BYTES


def _find_line_ends(data: bytes, n_quotes: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets just past every line feed, and the subset of those that are outside quotes."""
    byte_values = np.frombuffer(data, np.uint8)
    line_ends = np.flatnonzero(byte_values == ord("\n")) + 1
    return (
        line_ends,
        line_ends[
            (
                np.searchsorted(np.flatnonzero(byte_values == ord('"')), line_ends)
                + n_quotes
            )
            % 2
            == 0
        ],
    )


def _find_first_record_offset(file_system: FileSystem, split: dict) -> int | None:
    """Return the offset of the first record that the split owns, or ``None`` if there is none."""
    if split["start"] == 0:
        return 0
    n_quotes = split["quotes_before"]
    for offset, chunk in _iter_chunks(file_system, split):
        if len(record_ends := _find_line_ends(chunk, n_quotes)[1]):
            return offset + int(record_ends[0])
        n_quotes += chunk.count(b'"')
    return None


def _records(
    file_system: FileSystem, split: dict
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    if (offset := _find_first_record_offset(file_system, split)) is None:
        return
    max_start = split["end"] if split["end"] < split["size"] else inf
    remainder = b""
    with _open_split(file_system, split, offset) as source:
        while offset <= max_start:
            if len(remainder) > MAX_RECORD_BYTES:
                raise _UnreadableFileError(
                    f"the record at byte {offset} is longer than {MAX_RECORD_BYTES} bytes"
                )
            chunk = _read(
                source,
                max(
                    min(max_start - offset, _CHUNK_BYTES),
                    len(remainder),
                    _MIN_CHUNK_BYTES,
                ),
            )
            data = remainder + chunk
            line_ends, record_ends = _find_line_ends(data)
            bounds = np.concatenate(
                [[0], record_ends if chunk or not data else [len(data)]]
            )
            bounds = bounds[: np.searchsorted(bounds, max_start - offset, "right") + 1]
            if len(bounds) > 1:
                bounds = _split_stray_quote_spans(
                    data, bounds, line_ends[line_ends < bounds[-1]]
                )
                yield offset + bounds[:-1], _texts(data, bounds)
            if not chunk:
                return
            offset, remainder = offset + int(bounds[-1]), data[bounds[-1] :]


def _open_split(file_system: FileSystem, split: dict, offset: int) -> pa.NativeFile:
    if split.get("content") is not None:
        return pa.BufferReader(split["content"])
    file_info = file_system.get_file_info(split["path"])
    if (file_info.size, file_info.mtime_ns) != (split["size"], split["mtime_ns"]):
        raise SourceChangedError(split["path"])
    if split["path"].endswith(COMPRESSED):
        return file_system.open_input_stream(split["path"])
    file = file_system.open_input_file(split["path"])
    file.seek(offset)
    return file


def _read(source: pa.NativeFile, n_bytes: int) -> bytes:
    try:
        return source.read(n_bytes)
    except OSError as error:
        if isinstance(source, pa.CompressedInputStream) and error.errno is None:
            raise _UnreadableFileError(error) from error
        raise


def _split_stray_quote_spans(
    data: bytes, bounds: np.ndarray, line_ends: np.ndarray
) -> np.ndarray:
    """Split lines that were merged only by stray mid-field quotes, so that each is validated separately."""
    if len(line_ends) == len(bounds) - 2:
        return bounds
    is_well_formed = pc.match_substring_regex(
        _texts(data, bounds), _TIDY_RECORD
    ).to_numpy(zero_copy_only=False)
    return np.union1d(
        bounds, line_ends[~is_well_formed[np.searchsorted(bounds, line_ends) - 1]]
    )


def _texts(data: bytes, bounds: np.ndarray) -> pa.Array:
    """Decode the text between consecutive bounds, stripping the trailing LF or CRLF."""
    byte_values = np.frombuffer(data, np.uint8)
    starts = bounds[:-1]
    ends = bounds[1:]
    for terminator in b"\n\r":
        ends = ends - ((ends > starts) & (byte_values[ends - 1] == terminator))
    offsets = np.column_stack([starts, ends]).ravel().astype(np.int32)
    segments = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    try:
        return segments.take(np.arange(0, len(segments), 2)).cast(pa.string())
    except pa.ArrowInvalid as error:
        raise _UnreadableFileError("not UTF-8") from error
