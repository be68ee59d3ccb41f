"""Stage rows in partitioned temporary storage, so that per-partition work avoids repeated full scans."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import settings
from quayside.sources.tables import escape_glob
from quayside.storage import Storage

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
# A task keeps one file open and one row group buffered per partition in a pass, so these settings bound its memory.
_PARTS_PER_PASS = 32
_SMALL_BUFFER_OPTIONS = {
    "parquet.block.size": 1024 * 1024,
    "parquet.page.size": 128 * 1024,
}


@contextmanager
def stored_in_parts(
    df: DataFrame, partition_column: str, partition_values: Iterable[int]
) -> Iterator[Callable[[int], DataFrame]]:
    """Write ``df`` partitioned by ``partition_column``, and yield a function that reads a single partition.

    There is no shuffle or sort, so a large partition stays spread across tasks. The staged data is deleted on exit.
    """
    spark = df.sparkSession
    storage = Storage(df.sparkSession)
    schema = df.drop(partition_column).schema
    with storage.workspace(settings.get_shared_dir(spark)) as staging_dir:
        for batch in batched(partition_values, _PARTS_PER_PASS):
            _append_unsorted(
                df.where(F.col(partition_column).isin(*batch)),
                partition_column,
                staging_dir,
            )

        def read_partition(partition_value: int) -> DataFrame:
            partition_dir = f"{staging_dir}/{partition_column}={partition_value}"
            # An empty partition has no directory yet.
            storage.make_folder(partition_dir)
            return spark.read.schema(schema).parquet(escape_glob(partition_dir))

        yield read_partition


def _append_unsorted(df: DataFrame, partition_column: str, path: str) -> None:
    """Append ``df`` as partitioned Parquet without sorting it.

    Spark sorts each task's rows by partition unless it may open more concurrent writers than there are partitions.
    """
    conf = df.sparkSession.conf
    previous_max_writers = conf.get(_MAX_WRITERS_CONF)
    conf.set(_MAX_WRITERS_CONF, _PARTS_PER_PASS + 1)
    try:
        df.write.options(**_SMALL_BUFFER_OPTIONS).parquet(
            path, "append", partitionBy=partition_column
        )
    finally:
        conf.set(_MAX_WRITERS_CONF, previous_max_writers)
