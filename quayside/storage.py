"""Lightweight file operations on the Hadoop file system that Spark is configured to use."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def unique_token() -> str:
    """Return a short random token that is unique across runs and attempts."""
    return uuid.uuid4().hex[:12]


class Storage:
    """File operations for a single run. An instance can only delete paths that it allocated or created."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark._jvm
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._own_paths: set[str] = set()

    def new_folder(self, parent: str, prefix: str) -> str:
        """Allocate a unique directory path, without creating it, that :meth:`discard` can later delete."""
        directory = f"{parent}/{prefix}-{unique_token()}"
        self._own_paths.add(directory)
        return directory

    def discard(self, location: str) -> bool:
        """Delete a path from :meth:`new_folder` or :meth:`create_text`. Skip any other path and return False."""
        if location not in self._own_paths:
            return False
        file_system, path = self._open(location)
        file_system.delete(path, True)
        self._own_paths.discard(location)
        return True

    @contextmanager
    def workspace(self, parent: str) -> Iterator[str]:
        """Yield a temporary directory hidden from readers of ``parent``, and delete any remaining files on exit."""
        temp_dir = self.new_folder(parent, "_pending")
        try:
            yield temp_dir
        finally:
            self.discard(temp_dir)

    def setting(self, name: str) -> str | None:
        """Return a value from the session's Hadoop configuration."""
        return self._conf.get(name)

    def qualified(self, location: str) -> str:
        """Return the fully qualified path, including its scheme, so that it resolves the same way on every node."""
        file_system, path = self._open(location)
        return file_system.makeQualified(path).toString()

    def exists(self, location: str) -> bool:
        """Return whether a file or directory exists at the location."""
        file_system, path = self._open(location)
        return file_system.exists(path)

    def size(self, directory: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        file_system, path = self._open(directory)
        return file_system.getContentSummary(path).getLength()

    def make_folder(self, directory: str) -> None:
        """Create the directory and its parents if they do not exist."""
        file_system, path = self._open(directory)
        file_system.mkdirs(path)

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        file_system, path = self._open(directory)
        if not file_system.exists(path):
            return []
        # Fetch the paths from the JVM as a single string, since every Py4J call costs a round trip.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            file_system.listStatus(path)
        )
        joined = (
            getattr(self._jvm, "scala.collection.immutable.ArraySeq")
            .unsafeWrapArray(paths)
            .mkString("\0")
        )
        return sorted(entry.rpartition("/")[2] for entry in joined.split("\0") if entry)

    def move_if_free(self, source: str, destination: str) -> bool:
        """Rename a file or directory. Return False without moving it if the destination already exists."""
        file_system, target = self._open(destination)
        if file_system.exists(target):
            return False
        file_system.mkdirs(target.getParent())
        if not file_system.rename(self._path(source), target):
            raise OSError(f"Could not move {source} to {destination}")
        return True

    def read_text(self, location: str) -> str:
        """Read a small UTF-8 file as text."""
        return self.read_bytes(location).decode()

    def read_bytes(self, location: str) -> bytes:
        """Read a small file as bytes."""
        file_system, path = self._open(location)
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, location: str, text: str) -> None:
        """Write ``text`` to a small UTF-8 file, overwriting any existing file."""
        self.write_bytes(location, text.encode())

    def write_bytes(self, location: str, content: bytes) -> None:
        """Write ``content`` to a small file, overwriting any existing file."""
        file_system, path = self._open(location)
        stream = file_system.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_text(self, location: str, text: str) -> bool:
        """Atomically create a small file that :meth:`discard` can later delete. Return False if it already exists."""
        parent, _, name = location.rpartition("/")
        with self.workspace(parent) as temp_dir:
            self.write_text(f"{temp_dir}/{name}", text)
            if is_created := self.move_if_free(f"{temp_dir}/{name}", location):
                self._own_paths.add(location)
            return is_created

    def _open(self, location: str):
        path = self._path(location)
        return path.getFileSystem(self._conf), path
