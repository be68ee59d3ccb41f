"""Binary record format for one document's token ids. All numbers are little-endian.

    uint64  payload length
    uint32  masked checksum of the length
    payload int64 document id, uint8 1 if the id is non-null, uint8 bytes per token id (2 or 4), unsigned token ids
    uint32  masked checksum of the payload

The length has its own checksum, so corruption is detected before it is used to read the payload. Checksums are
CRC-32 values masked by a rotation and an offset, since the plain CRC of data that includes its own CRC is constant.
"""

from __future__ import annotations

import zlib
from struct import Struct
from typing import BinaryIO

import numpy as np

_LENGTH = Struct("<Q")
_CHECKSUM = Struct("<I")
_DOCUMENT = Struct("<q?B")
_MASK_ROTATION, _MASK_OFFSET = 15, 0xA282EAD8


class CorruptRecordError(ValueError):
    """Raised when a record is truncated, missing, or fails checksum verification."""


def _masked_crc(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return _CHECKSUM.pack(
        ((crc >> _MASK_ROTATION | crc << 32 - _MASK_ROTATION) + _MASK_OFFSET)
        & 0xFFFFFFFF
    )


def _verify_checksum(data: bytes, size: int) -> bytes:
    if data[size:] != _masked_crc(data[:size]):
        raise CorruptRecordError(
            "A record is cut short or does not match its checksum."
        )
    return data[:size]


def encode_record(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    """Serialise a document as a record. ``token_ids`` must have dtype ``<u2`` or ``<u4``."""
    payload = (
        _DOCUMENT.pack(doc_id or 0, doc_id is not None, token_ids.itemsize)
        + token_ids.tobytes()
    )
    length = _LENGTH.pack(len(payload))
    return b"".join([length, _masked_crc(length), payload, _masked_crc(payload)])


def read_record(stream: BinaryIO) -> tuple[int | None, np.ndarray]:
    """Read and verify the next record, and return its document id and token ids."""
    (size,) = _LENGTH.unpack(
        _verify_checksum(stream.read(_LENGTH.size + _CHECKSUM.size), _LENGTH.size)
    )
    payload = _verify_checksum(stream.read(size + _CHECKSUM.size), size)
    doc_id, has_id, bytes_per_token = _DOCUMENT.unpack_from(payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{bytes_per_token}", offset=_DOCUMENT.size
    )
