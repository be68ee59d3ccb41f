"""A message queue backed by a folder of Parquet files, with support for replaying a table through it.

Consumers accept any streaming DataFrame with ``message_id``, ``received_at`` and ``body``, so a message broker's
Spark source can replace the folder with a single ``select``.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from quayside.sources.tables import SCHEMAS
from quayside.storage import Storage, unique_token


class FolderQueue:
    """A folder-backed queue that any number of consumers can read independently. Each delivery is atomic."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str = SCHEMAS["notifications"],
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._storage = Storage(spark)
        self._storage.make_folder(folder)

    def stream(self) -> DataFrame:
        """Return the queue as a stream in which each trigger reads all available messages.

        Consumers that depend on message order do their own batching; see ``OrderedConsumer``.
        """
        return self._reader().parquet(self._folder)

    def unordered_stream(self, max_files_per_batch: int | None) -> DataFrame:
        """Return a stream with a file limit per micro-batch, oldest files first, for order-independent consumers."""
        return (
            self._reader()
            .option("maxFilesPerTrigger", max_files_per_batch or 2**31 - 1)
            .parquet(self._folder)
        )

    def read(self, name: str | None = None) -> DataFrame:
        """Read all rows delivered so far, or only the delivery with the given ``name``."""
        folder = f"{self._folder}/delivery-{name}" if name else self._folder
        return (
            self._spark.read.schema(self._schema)
            .option("recursiveFileLookup", True)
            .parquet(folder)
        )

    def send(self, df: DataFrame, name: str | None = None) -> None:
        """Deliver ``df`` to all consumers. ``name`` is an idempotency key: later deliveries using it are dropped."""
        with self._storage.workspace(self._folder) as temp_dir:
            df.write.parquet(temp_dir)
            self._deliver(temp_dir, name)

    def replay(self, df: DataFrame, position: Column, n_lots: int) -> Iterator[int]:
        """Deliver a table unchanged in ``n_lots`` batches of ascending numeric ``position``.

        Yields the 1-based batch number after each batch is delivered. No batch is empty if there are at least
        as many distinct positions as batches.
        """
        quantiles = [batch_no / n_lots for batch_no in range(1, n_lots)]
        positions_df = df.select(position.alias("position")).distinct()
        boundaries = (
            positions_df.agg(F.percentile_approx("position", quantiles)).first()[0]
            or []
        )
        batch_no_col = sum(
            ((position > boundary).cast("int") for boundary in boundaries), F.lit(1)
        )
        with self._storage.workspace(self._folder) as temp_dir:
            df.withColumn("lot", batch_no_col).write.partitionBy("lot").parquet(
                temp_dir
            )
            for batch_no in range(1, n_lots + 1):
                if self._storage.exists(f"{temp_dir}/lot={batch_no}"):
                    self._deliver(f"{temp_dir}/lot={batch_no}")
                yield batch_no

    def _reader(self) -> DataStreamReader:
        return self._spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", True
        )

    def _deliver(self, source_dir: str, name: str | None = None) -> None:
        self._storage.move_if_free(
            source_dir, f"{self._folder}/delivery-{name or unique_token()}"
        )
