"""Executor-side file listing, used by ``file_store``.

Uses Arrow because Spark's own listing is held in a single process and skips empty files and names such as
``_a.csv``. An address has the form ``<bucket>/<key>``.
"""

from __future__ import annotations

import errno
import hashlib
import re
from collections.abc import Iterator

from pyarrow.fs import FileInfo, FileSelector, FileType

from quayside.sources.file_splits import COMPRESSED
from quayside.workers import TaskFolder

# Addresses come from messages and are untrusted, so reject empty, "." and ".." segments and NUL characters.
_UNSAFE_PATH_PATTERN = re.compile(r"(\A|/)\.{0,2}(/|\Z)|\0")
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


class FileListing:
    """Lists the objects under a root. A ``<name>.csv`` folder of ``part-*`` files is treated as one object."""

    def __init__(self, root: TaskFolder) -> None:
        self._file_system, self._base = root.connect()

    def objects_at(self, address: str) -> Iterator[dict]:
        """Yield the metadata of the object at ``address``, if it exists."""
        if "/" in address and (parts := self._parts(self._entry(address))):
            yield _build_object_metadata(address, parts)

    def objects_in(
        self, address: str, max_depth: float, pass_on: bool = False
    ) -> Iterator[dict]:
        """Yield the metadata of the objects up to ``max_depth`` levels below a folder.

        If ``pass_on`` is set, also yield the ``address`` of each folder left unlisted at the depth limit.
        """
        if address and self._entry(address).type != FileType.Directory:
            return
        entries = self._children(f"{self._base}/{address}".rstrip("/"))
        checksum_files = {f".{entry.base_name}.crc" for entry in entries}
        for entry in entries:
            child_address = f"{address}/{entry.base_name}".lstrip("/")
            if parts := self._parts(entry):
                if address and entry.base_name not in checksum_files:
                    yield _build_object_metadata(child_address, parts)
            elif max_depth > 1:
                yield from self.objects_in(child_address, max_depth - 1, pass_on)
            elif pass_on:
                yield {"address": child_address}

    def splits(
        self, object_id: int, address: str, max_bytes: int, n_cores: int
    ) -> Iterator[dict]:
        """Yield the input splits (byte ranges) of the object currently stored at ``address``."""
        parts = [part for part in self._parts(self._entry(address)) if part.size]
        split_bytes = min(
            max(sum(part.size for part in parts) // n_cores + 1, _MIN_SPLIT_BYTES),
            max_bytes,
        )
        for part_no, part in enumerate(parts):
            step = part.size if part.path.endswith(COMPRESSED) else split_bytes
            part_metadata = {
                "object_id": object_id,
                "part_no": part_no,
                "path": part.path,
                "size": part.size,
            }
            for start in range(0, part.size, step):
                yield part_metadata | {
                    "mtime_ns": part.mtime_ns,
                    "start": start,
                    "end": min(start + step, part.size),
                }

    def _entry(self, address: str) -> FileInfo:
        try:
            if not _UNSAFE_PATH_PATTERN.search(address):
                return self._file_system.get_file_info(f"{self._base}/{address}")
        except OSError as error:
            if error.errno != errno.ENAMETOOLONG:
                raise
        return FileInfo(address, FileType.NotFound)

    def _children(self, path: str) -> list[FileInfo]:
        return self._file_system.get_file_info(FileSelector(path, allow_not_found=True))

    def _parts(self, entry: FileInfo) -> list[FileInfo]:
        """Return the data files that make up ``entry``, or an empty list if it is not an object."""
        if entry.type == FileType.Directory and entry.base_name.endswith(".csv"):
            parts = (
                part
                for part in self._children(entry.path)
                if part.is_file and part.base_name.startswith("part-")
            )
            return sorted(parts, key=lambda part: part.path)
        return [entry] if entry.is_file else []


def _build_object_metadata(address: str, parts: list[FileInfo]) -> dict:
    size = sum(part.size for part in parts)
    mtime_ns = max(part.mtime_ns for part in parts)
    digest = hashlib.md5(
        f"{address}/{size}/{mtime_ns}".encode(), usedforsecurity=False
    ).digest()
    bucket, _, key = address.partition("/")
    return {
        "object_id": int.from_bytes(digest[:8], signed=True),
        "bucket_name": bucket,
        "object_key": key,
        "etag": digest.hex(),
        "size_bytes": size,
        "last_modified": mtime_ns // 1000,
    }
