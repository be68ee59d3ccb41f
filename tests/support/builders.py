"""Helpers for building test stores, queues and DataFrames, and for collecting results."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.sinks.lake import Lake
from quayside.sources.queue import FolderQueue
from quayside.sources.store import TableStore
from quayside.sources.tables import SCHEMAS
from tests.support.odd_tables import START, make_upload_body


def make_df(spark: SparkSession, rows: list[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame from row tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted by ``repr``."""
    return sorted(
        (tuple(row) for row in df.select(*columns or ["*"]).collect()), key=repr
    )


def make_csv_records(spark: SparkSession, *files: list[str]) -> DataFrame:
    """Create a ``csv_records`` DataFrame from one list of lines per file. Object IDs and line numbers start at 1."""
    rows = [
        (object_id, n, line)
        for object_id, lines in enumerate(files, 1)
        for n, line in enumerate(lines, 1)
    ]
    return make_df(spark, rows, SCHEMAS["csv_records"])


def make_store(spark: SparkSession, files: dict[str, list[str]]) -> TableStore:
    """Create a store with the given files in its landing bucket.

    Arrival times follow the order of ``files``, and files with identical content share an eTag.
    """
    listing = [
        (
            n,
            "ingest",
            key,
            f"etag{list(files.values()).index(lines)}",
            1,
            START + timedelta(minutes=n),
            None,
            None,
        )
        for n, (key, lines) in enumerate(files.items(), 1)
    ]
    return TableStore(
        make_df(spark, listing, SCHEMAS["store_objects"]),
        make_csv_records(spark, *files.values()),
    )


def make_queue(lake: Lake, schema: str = SCHEMAS["notifications"]) -> FolderQueue:
    """Create an empty queue in the lake's storage."""
    return FolderQueue(
        lake.spark, lake.storage.new_folder(lake.path("test-queues"), "queue"), schema
    )


def make_upload_notifications(
    spark: SparkSession, keys_by_message_id: dict[int, str]
) -> DataFrame:
    """Create an upload notification for each object key. Message ``n`` is received ``n`` seconds after ``START``."""
    rows = [
        (n, START + timedelta(seconds=n), make_upload_body("ingest", key, f"etag{n}"))
        for n, key in keys_by_message_id.items()
    ]
    return make_df(spark, rows, SCHEMAS["notifications"])


def local_path(lake: Lake, location: str = "") -> Path:
    """Return the filesystem path of a location in a local lake."""
    return Path(lake.path(location).removeprefix("file:"))


def list_parquet_files(lake: Lake, location: str) -> list[Path]:
    """Recursively list the Parquet files under a location in a local lake."""
    return sorted(local_path(lake, location).rglob("*.parquet"))


def put_file(root: Path, relative_path: str, content: str | bytes) -> Path:
    """Write a file under a local store's root and return its path."""
    path = root / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    return path


def simulate_restart(lake: Lake) -> Lake:
    """Reopen the same storage and catalog as a new process would, without ownership of anything in them."""
    return Lake(lake.spark, lake.root, lake.prefix)


def fail_once(monkeypatch, target: object, method_name: str) -> None:
    """Patch a method to raise on its next call only, simulating a process crash just before the call."""
    original = getattr(target, method_name)

    def restore_and_raise(*_args, **_kwargs):
        monkeypatch.setattr(target, method_name, original)
        raise InterruptedError(method_name)

    monkeypatch.setattr(target, method_name, restore_and_raise)
