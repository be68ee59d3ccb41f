"""Utilities for Python code on executors: package distribution and access to the session's storage."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from dataclasses import dataclass, field
from functools import cache
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.fs as pafs
from pyspark import SparkContext
from pyspark.sql import SparkSession

from quayside import settings
from quayside.storage import Storage, unique_token

# Maps Hadoop S3A settings to the equivalent PyArrow S3FileSystem arguments.
_S3_SETTINGS = {
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
}

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so it does not need to be installed there."""
    context = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_lock:
        # If the package is not a directory, it was submitted as an archive and the executors already have it.
        if context in _shipped_contexts or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(
            zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for source_file in sorted(package_dir.rglob("*.py")):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        archive_path = (
            f"{settings.get_shared_dir(spark)}/{package_dir.name}-{unique_token()}.zip"
        )
        Storage(spark).write_bytes(archive_path, zip_buffer.getvalue())
        context.addPyFile(archive_path)
        _shipped_contexts.add(context)


@dataclass(frozen=True)
class TaskFolder:
    """A directory that tasks access through PyArrow, using the same endpoint and credentials as Spark."""

    location: str
    s3_options: tuple[tuple[str, str], ...] = field(default=(), repr=False)

    @classmethod
    def of(cls, spark: SparkSession, location: str) -> TaskFolder:
        """Create an instance for a location. Per-bucket ``fs.s3a.bucket.<name>.*`` settings override global ones."""
        storage, url = Storage(spark), urlsplit(location)
        if url.scheme not in ("s3", "s3a"):
            return cls(storage.qualified(location))

        def get_s3a_setting(name: str) -> str | None:
            return storage.setting(
                f"fs.s3a.bucket.{url.netloc}.{name}"
            ) or storage.setting(f"fs.s3a.{name}")

        options = {
            argument: value
            for name, argument in _S3_SETTINGS.items()
            if (value := get_s3a_setting(name))
        }
        options["scheme"] = (
            "http" if get_s3a_setting("connection.ssl.enabled") == "false" else "https"
        )
        return cls(location.rstrip("/"), tuple(options.items()))

    def connect(self) -> tuple[pafs.FileSystem, str]:
        """Return the PyArrow filesystem and the directory's path within it."""
        if self.location.startswith("file:"):
            return pafs.LocalFileSystem(), self.location.removeprefix("file:")
        if self.s3_options:
            return (
                _create_s3_filesystem(self.s3_options),
                self.location.partition("://")[2],
            )
        return pafs.FileSystem.from_uri(self.location)


@cache
def _create_s3_filesystem(options: tuple[tuple[str, str], ...]) -> pafs.FileSystem:
    return pafs.S3FileSystem(**dict(options))
