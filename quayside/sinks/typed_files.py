"""Convert any number of CSV files to Parquet in a single job, each with its own schema.

Spark's writer supports one schema per job, which would require a job and a scan for every file layout. Instead,
each task streams its records through Arrow and writes one part file per input file. Records that are already
partitioned by block, such as those read from a file system, need no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import settings
from quayside.operators.blocks import (
    BLOCK_KEY,
    bucket_by_block,
    is_partitioned_by_block,
    repartition_by_block,
)
from quayside.operators.csv_files import line_values
from quayside.operators.pinning import MaterializedFrame, pin
from quayside.sinks import parquet_parts
from quayside.sinks.lake import Lake
from quayside.workers import TaskFolder, ship_package

_ROUTE_COLUMNS = ["object_id", "header_no", "delimiter", "target_no"]


def write_typed_files(
    lake: Lake, records: DataFrame, files: DataFrame
) -> MaterializedFrame:
    """Write each file as Snappy Parquet to all of its output ``folders`` in the lake, and return ``files``.

    ``files`` contains rows from ``infer_schemas`` plus ``folders``, which must be new. A header-only file produces
    an empty part file. Files with the same folders, schema and delimiter may be assigned the same ``target_no``,
    in which case they share part files.
    """
    if "target_no" not in files.columns:
        # Small files with the same layout are cast together when their target numbers are close.
        files = files.sortWithinPartitions("delimiter", "column_types")
        files = files.withColumn("target_no", F.monotonically_increasing_id())
    target_json = F.to_json(
        F.struct("folders", "delimiter", "column_names", "column_types")
    )
    write_plan = pin(files.withColumn("target", target_json))
    if write_plan.max_rows:
        _write(
            lake,
            *_attach_routes(
                records.where("line <> ''"),
                write_plan.select(*_ROUTE_COLUMNS, "target"),
            ),
        )
    return write_plan.select(*files.columns)


def _attach_routes(
    lines: DataFrame, routes: MaterializedFrame
) -> tuple[DataFrame, dict[int, str]]:
    """Return the lines joined with their ``_ROUTE_COLUMNS``, and a mapping from ``target_no`` to target.

    If the routes are too large to broadcast, the mapping is empty and each block's first row carries the ``target``.
    """
    if routes.can_broadcast:
        routed_df = lines.join(F.broadcast(routes.rows.drop("target")), "object_id")
        if not is_partitioned_by_block(routed_df):
            routed_df = repartition_by_block(
                routed_df, settings.get_parallelism(lines.sparkSession)
            )
        targets = dict(routes.rows.select("target_no", "target").collect())
        return routed_df.withColumn("target", F.lit(None).cast("string")), targets
    lines = lines if is_partitioned_by_block(lines) else bucket_by_block(lines)
    block_starts_df = (
        lines.groupBy(BLOCK_KEY)
        .agg(F.min("record_no").alias("start_no"))
        .join(routes.rows, "object_id")
    )
    routed_df = lines.join(block_starts_df.hint("merge"), BLOCK_KEY)
    return (
        routed_df.withColumn(
            "target", F.expr("IF(record_no = start_no, target, NULL)")
        ),
        {},
    )


def _write(lake: Lake, lines: DataFrame, targets: dict[int, str]) -> None:
    # An unquoted line is half the size of its parsed fields, so it is passed as is and split by Arrow.
    # Its fields are an empty array, not null: Spark's Arrow writer takes quadratic time on consecutive null arrays.
    line = F.col("line")
    is_data = F.expr("record_no > header_no")
    sorted_df = lines.sortWithinPartitions("target_no", F.isnull("target")).select(
        "target_no",
        "target",
        F.when(is_data & ~line.contains('"'), line).alias("plain_line"),
        F.when(is_data & line.contains('"'), line_values())
        .otherwise(F.array())
        .alias("quoted_fields"),
    )
    root = TaskFolder.of(lake.spark, lake.root)
    broadcast_targets = lake.spark.sparkContext.broadcast(targets)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parquet_parts.write_parts(
            root, broadcast_targets.value, TaskContext.get().partitionId(), batches
        )
        return iter(())

    ship_package(lake.spark)
    try:
        sorted_df.mapInArrow(write_partition, "nothing INT").collect()
    finally:
        broadcast_targets.destroy()


def describe_typed_files(lake: Lake, df: DataFrame) -> DataFrame:
    """Add ``n_rows``, ``n_nulls`` and ``column_types`` as read back from each row's ``folder``, if it has one."""
    ship_package(lake.spark)
    return df.repartition(settings.get_parallelism(lake.spark)).mapInArrow(
        partial(parquet_parts.describe_folders, TaskFolder.of(lake.spark, lake.root)),
        f"{df.schema.toNullable().toDDL()}, n_rows BIGINT, n_nulls BIGINT, column_types ARRAY<STRING>",
    )
