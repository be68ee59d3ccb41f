"""Partition the records of many files so that they are shuffled at most once, however many passes follow.

Records with a ``block_no`` are co-located by file and block: a small file is one block, a large file spans many.
When there are too many files to broadcast their metadata, the records are bucketed by block. Joins then shuffle
only the metadata to match the buckets, and the records are not shuffled again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import settings
from quayside.operators.joins import lookup_join
from quayside.operators.pinning import MaterializedFrame, pin
from quayside.storage import unique_token

BLOCK_KEY = ["object_id", "block_no"]

# Estimated size of the metadata for one file, such as its header, column names and types.
_BYTES_PER_FILE = 1024


def is_partitioned_by_block(records: DataFrame) -> bool:
    """Return whether the records are partitioned by file and block, as indicated by a ``block_no`` column."""
    return "block_no" in records.columns


def exceeds_broadcast_limit(files: MaterializedFrame) -> bool:
    """Return whether the metadata for these files is likely to exceed the broadcast threshold."""
    return files.max_rows * _BYTES_PER_FILE > settings.get_broadcast_threshold(
        files.rows.sparkSession
    )


def repartition_by_block(records: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition the records by file and block. Record numbers are unique within a file, so no file causes skew."""
    if not is_partitioned_by_block(records):
        chunk_no = F.expr(
            f"record_no DIV {settings.get_hot_key_threshold(records.sparkSession)}"
        )
        records = records.withColumn("block_no", F.pmod(chunk_no, 4 * n_partitions))
    return records.repartition(n_partitions, *BLOCK_KEY)


def bucket_by_block(records: DataFrame) -> DataFrame:
    """Write the records to the shared directory, bucketed by block, and read them back. Drops the catalog entry."""
    spark = records.sparkSession
    name = f"records_{unique_token()}"
    n_buckets = min(
        settings.get_parallelism(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    table = f"spark_catalog.default.{name}"
    table_path = f"{settings.get_shared_dir(spark)}/{name}"
    writer = repartition_by_block(records, n_buckets).write.bucketBy(
        n_buckets, *BLOCK_KEY
    )
    writer.saveAsTable(table, "parquet", path=table_path)
    try:
        return spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")


def join_files(
    records: DataFrame, files: DataFrame | MaterializedFrame, how: str = "inner"
) -> DataFrame:
    """Join records with per-file metadata on ``object_id``. Bucketed records are never shuffled."""
    files = pin(files)
    if files.can_broadcast or not is_partitioned_by_block(records):
        return lookup_join(records, files, "object_id", how)
    return records.join(
        records.select(*BLOCK_KEY)
        .distinct()
        .join(files.rows, "object_id")
        .hint("merge"),
        BLOCK_KEY,
        how,
    )
