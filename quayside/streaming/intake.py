"""Assign IDs to raw JSON messages from an object store and append them to the queue that all consumers read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions import times
from quayside.operators.joins import lookup_join
from quayside.operators.pinning import checkpoint
from quayside.sinks.lake import Lake
from quayside.sources.queue import FolderQueue
from quayside.sources.tables import escape_glob
from quayside.streaming.consumer import Consumer


def read_raw_messages(
    spark: SparkSession, line_folder: str | None = None, file_folder: str | None = None
) -> DataFrame:
    """Stream messages as a ``body`` column: one per line from ``line_folder`` and one per file from ``file_folder``.

    Empty lines and empty files are skipped. As with any Spark file stream, files must be written atomically, and
    those whose name starts with ``_`` or ``.`` are treated as incomplete and ignored.
    """
    sources = [
        (path, wholetext)
        for path, wholetext in [(line_folder, False), (file_folder, True)]
        if path
    ]
    if not sources:
        raise ValueError(
            "Name a folder with one message per line, one with one message per file, or both."
        )
    streams = (
        spark.readStream.text(escape_glob(path), wholetext, recursiveFileLookup=True)
        for path, wholetext in sources
    )
    return reduce(DataFrame.union, streams).where("value <> ''").toDF("body")


class MessageIntake(Consumer):
    """Appends every ``body``, even if malformed or duplicated, to a queue with a new ID and the current timestamp.

    IDs continue from the queue's maximum, so only one intake may write to a queue at a time. Replaying a batch is
    idempotent.
    """

    def __init__(self, lake: Lake, queue: FolderQueue, name: str = "intake") -> None:
        super().__init__(lake, name)
        self.queue = queue
        self._last_id: int | None = None

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if self._last_id is None:
            self._last_id = _get_max_message_id(self.queue.read(), 0)
        # Derive IDs from one summary row per partition to avoid shuffling the message bodies.
        index_columns = {
            "task": F.spark_partition_id(),
            "place": F.monotonically_increasing_id(),
        }
        indexed_df = checkpoint(batch.withColumns(index_columns))
        partition_stats_df = indexed_df.groupBy("task").agg(
            F.count("*").alias("n"), F.max("place").alias("last_place")
        )
        running_count = F.sum("n").over(
            Window.partitionBy(F.col("task") >= 0).orderBy("task")
        )
        messages_df = lookup_join(
            indexed_df,
            partition_stats_df.select(
                "task", (running_count - F.col("last_place")).alias("shift")
            ),
            "task",
        ).select(
            (F.col("place") + F.col("shift") + self._last_id).alias("message_id"),
            times.to_utc_timestamp_ntz(F.current_timestamp()).alias("received_at"),
            "body",
        )
        idempotency_key = f"{self.stream_id()}-{batch_id}"
        self.queue.send(messages_df, idempotency_key)
        self._last_id = _get_max_message_id(
            self.queue.read(idempotency_key), self._last_id
        )


def _get_max_message_id(messages_df: DataFrame, lower_bound: int) -> int:
    return messages_df.agg(F.greatest(F.max("message_id"), F.lit(lower_bound))).first()[
        0
    ]
