"""An object store backed by a file system. Tasks list and read the files, so no process holds the full listing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quayside import settings
from quayside.functions import paths
from quayside.operators import blocks
from quayside.operators.pinning import MaterializedFrame, checkpoint, pin
from quayside.sources import file_splits
from quayside.sources.file_listing import FileListing
from quayside.sources.store import ADDRESS_COLUMNS, ObjectStore
from quayside.workers import TaskFolder, ship_package

_LONG, _TEXT = pa.int64(), pa.string()
_OBJECT_FIELDS = {
    "object_id": _LONG,
    "bucket_name": _TEXT,
    "object_key": _TEXT,
    "etag": _TEXT,
    "size_bytes": _LONG,
    "last_modified": pa.timestamp("us"),
}
_SPLIT_FIELDS = {"path": _TEXT} | dict.fromkeys(
    ["object_id", "part_no", "size", "mtime_ns", "start", "end"], _LONG
)
# There are few buckets and datasets, so one task lists to this depth. Delivery folders are then listed in parallel.
_SHARED_DEPTH = 3
_ROWS_PER_BATCH = 256

# Spark CSV writer options that let every value round-trip unchanged.
_LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class FileStore(ObjectStore):
    """Exposes all files under ``root`` as objects, regardless of name or size. Each top-level folder is a bucket.

    A ``<name>.csv`` folder of ``part-*`` files, each with a header, is treated as one object; this is how Spark
    writes an object too large for a single task. Plain file systems have no eTags, so an object's ID and eTag are
    derived from its address, size and modification time. Uploading to an existing key creates a new object.
    """

    can_filter_records = False

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = TaskFolder.of(spark, root)
        ship_package(spark)

    def put_csv(self, df: DataFrame, bucket: str, key: str) -> None:
        """Write ``df`` as a new comma-separated object with a header."""
        df.write.options(**_LOSSLESS_CSV_OPTIONS).csv(
            f"{self._root.location}/{bucket}/{key}"
        )

    def listing(self) -> DataFrame:
        def list_top_levels(listing: FileListing, _: dict) -> Iterable[dict]:
            return listing.objects_in("", _SHARED_DEPTH, pass_on=True)

        def list_recursively(listing: FileListing, entry: dict) -> Iterable[dict]:
            return (
                listing.objects_in(entry["address"], inf)
                if entry["address"]
                else [entry]
            )

        entries_df = self._listed(
            self._spark.range(0, 1, 1, 1),
            list_top_levels,
            _OBJECT_FIELDS | {"address": _TEXT},
        )
        return self._listed(self._dealt(entries_df), list_recursively, _OBJECT_FIELDS)

    def listing_near(self, addresses: DataFrame) -> DataFrame:
        folders_df = self._dealt(
            addresses.select(
                paths.parent(paths.join(*ADDRESS_COLUMNS)).alias("address")
            ),
            "address",
        )
        return self._listed(
            folders_df.distinct(),
            lambda listing, row: listing.objects_in(row["address"], 1),
            _OBJECT_FIELDS,
        )

    def find(self, addresses: MaterializedFrame) -> MaterializedFrame:
        requested_df = self._dealt(
            addresses.rows.select(paths.join(*ADDRESS_COLUMNS).alias("address")),
            "address",
        ).distinct()
        found_df = self._listed(
            requested_df,
            lambda listing, row: listing.objects_at(row["address"]),
            _OBJECT_FIELDS,
        )
        return pin(found_df.select(*ADDRESS_COLUMNS, "object_id"))

    def records(self, objects: DataFrame | MaterializedFrame) -> DataFrame:
        """Return the objects' records, which are read split by split from the source files on every pass.

        A file that is not UTF-8 or cannot be decompressed produces a malformed record. A large file that changes
        between two passes fails the job, so that all passes see consistent data.
        """
        objects = pin(objects.select("object_id", *ADDRESS_COLUMNS))
        root = self._root

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, _ = root.connect()
            for batch in batches:
                for split in batch.to_pylist():
                    yield from file_splits.read_split(file_system, split)

        schema = "object_id BIGINT, block_no BIGINT, record_no BIGINT, line STRING"
        records_df = self._splits(objects.rows).mapInArrow(read_partition, schema)
        return (
            blocks.bucket_by_block(records_df)
            if blocks.exceeds_broadcast_limit(objects)
            else records_df
        )

    def _splits(self, objects: DataFrame) -> DataFrame:
        """Return the objects' splits, distributed across tasks, each with the ``quotes_before`` it in its file."""
        max_bytes = (
            self._spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        n_cores = self._spark.sparkContext.defaultParallelism
        root = self._root

        def plan_splits(listing: FileListing, row: dict) -> Iterable[dict]:
            return listing.splits(
                row["object_id"],
                f"{row['bucket_name']}/{row['object_key']}",
                max_bytes,
                n_cores,
            )

        def add_quote_count(_: FileListing, split: dict) -> Iterable[dict]:
            return [
                split | {"n_quotes": file_splits.count_quotes(root.connect()[0], split)}
            ]

        def prefetch_small_file(_: FileListing, split: dict) -> Iterable[dict]:
            return [
                split
                | {"content": file_splits.read_small_file(root.connect()[0], split)}
            ]

        splits_df = self._listed(self._dealt(objects), plan_splits, _SPLIT_FIELDS)
        quote_counts_df = self._listed(
            self._dealt(splits_df), add_quote_count, _SPLIT_FIELDS | {"n_quotes": _LONG}
        )
        quotes_before = F.sum("n_quotes").over(
            Window.partitionBy("path").orderBy("start")
        ) - F.col("n_quotes")
        repartitioned_df = self._dealt(
            quote_counts_df.withColumn("quotes_before", quotes_before)
        )
        return checkpoint(
            self._listed(
                repartitioned_df,
                prefetch_small_file,
                _SPLIT_FIELDS | {"quotes_before": _LONG, "content": pa.binary()},
            )
        )

    def _dealt(self, df: DataFrame, *partition_keys: str) -> DataFrame:
        return df.repartition(settings.get_parallelism(self._spark), *partition_keys)

    def _listed(
        self,
        df: DataFrame,
        expand_row: Callable[[FileListing, dict], Iterable[dict]],
        fields: dict,
    ) -> DataFrame:
        """Flat-map ``expand_row`` over the rows of ``df``, giving it access to the store's file listing."""
        root, schema = self._root, pa.schema(fields)

        def expand_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            listing = FileListing(root)
            output_rows = (
                output_row
                for batch in batches
                for row in batch.to_pylist()
                for output_row in expand_row(listing, row)
            )
            return (
                pa.RecordBatch.from_pylist(list(chunk), schema)
                for chunk in batched(output_rows, _ROWS_PER_BATCH)
            )

        return df.mapInArrow(
            expand_partition, from_arrow_schema(schema, prefer_timestamp_ntz=True)
        )
