"""Run a micro-batch handler on a stream, either until the queue is drained or continuously."""

from __future__ import annotations

import json
import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import count
from math import ceil
from time import sleep

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quayside import settings
from quayside.operators.ordering import OrderedRows
from quayside.sinks.lake import Lake
from quayside.workers import ship_package

logger = logging.getLogger(__name__)

RESTART_DELAY_SECONDS = 10.0

BatchHandler = Callable[[DataFrame, int], object]


def _build_stream_writer(
    stream: DataFrame, checkpoint_dir: str, poll_seconds: float | None
) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir)
    if poll_seconds is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{poll_seconds} seconds")


def consume(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: str,
    poll_seconds: float | None = None,
) -> None:
    """Call ``handler`` with each micro-batch and its ID, ignoring the return value.

    Without ``poll_seconds``, this returns once all available data is processed; with it, the query runs until
    stopped. A batch is committed only when the handler returns. If the handler raises, the query stops, the
    original exception is re-raised to the caller, and the next call retries the same batch.
    """
    errors: list[Exception] = []

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        try:
            handler(batch, batch_id)
        except Exception as error:
            errors.append(error)
            raise

    query = (
        _build_stream_writer(stream, checkpoint_dir, poll_seconds)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if not errors:
            raise
    finally:
        query.stop()
    if errors:
        raise errors[0]


def run_with_restarts(
    run: Callable[[], object],
    delay_seconds: float = RESTART_DELAY_SECONDS,
    max_restarts: int | None = None,
) -> None:
    """Retry ``run`` until it succeeds, sleeping after each failure. Re-raise once ``max_restarts`` is exhausted."""
    for n_restarts in count():
        try:
            run()
            return
        except Exception as error:
            if n_restarts == max_restarts:
                raise
            logger.warning("Restarting in %s seconds after: %r", delay_seconds, error)
            sleep(delay_seconds)


def _deduplicate_batches(
    key: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(pc.index_in(batch[key].unique(), batch[key]))


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by key. Each key is stored once and never expires, so state is kept off-heap in RocksDB.

    Streaming deduplication has no map-side combine, so all rows of a hot key would be shuffled to one task. A
    stateless first pass reduces them to one row per Arrow batch.
    """
    settings.configure_rocksdb_state_store(stream.sparkSession)
    ship_package(stream.sparkSession)
    return stream.mapInArrow(
        partial(_deduplicate_batches, key), stream.schema
    ).dropDuplicates([key])


class Consumer(ABC):
    """Base class for jobs that process a stream in micro-batches and checkpoint to a lake under their ``name``."""

    def __init__(self, lake: Lake, name: str) -> None:
        self.lake = lake
        self.name = name

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply transformations that must run in the streaming query itself, such as stateful operators."""
        return stream

    @abstractmethod
    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. An interrupted batch is replayed with the same rows and ID."""

    def run(self, stream: DataFrame, poll_seconds: float | None = None) -> None:
        """Resume from the last checkpoint and run until drained, or continuously if ``poll_seconds`` is set."""
        consume(
            self.prepare(stream), self.handle, self.state_path("progress"), poll_seconds
        )

    def state_path(self, relative_path: str) -> str:
        """Return a path in this consumer's state directory, which persists across runs."""
        return self.lake.state_path(self.name, relative_path)

    def stream_id(self) -> str:
        """Return the streaming query ID that Spark assigned on first start, which is stable across restarts."""
        return json.loads(
            self.lake.storage.read_text(self.state_path("progress/metadata"))
        )["id"]


class OrderedConsumer(Consumer):
    """A consumer whose result depends on row ``order`` and must be independent of batch size.

    A source can only limit batch size by file, and files may contain rows in any order. Each trigger therefore reads
    all available data and splits it into batches in sort order. The split plan is persisted, so a replay produces
    the same batches.
    """

    order: Sequence[str] = ("message_id",)

    def run(
        self,
        stream: DataFrame,
        poll_seconds: float | None = None,
        batch_size: int | None = None,
    ) -> None:
        """Run like :meth:`Consumer.run`, with at most ``batch_size`` distinct rows per batch."""
        handler = partial(self._handle_trigger, batch_size)
        consume(
            self.prepare(stream), handler, self.state_path("progress"), poll_seconds
        )

    def _handle_trigger(
        self, batch_size: int | None, trigger_df: DataFrame, trigger_id: int
    ) -> None:
        split_plan = self._stored_cut(trigger_id) or self._new_cut(
            trigger_df, trigger_id, batch_size
        )
        if split_plan["n_batches"] == 1:
            self.handle(trigger_df, split_plan["first_id"])
            return
        numbered_df = (
            OrderedRows.of(trigger_df.distinct(), [], self.order)
            .with_row_number("_turn")
            .rows
        )
        batch_col = F.expr(
            f"(_turn - 1) DIV {split_plan['batch_size']} + {split_plan['first_id']}"
        )
        with self.lake.storage.workspace(self.state_path("cuts")) as temp_dir:
            numbered_df.select(
                *trigger_df.columns, batch_col.alias("batch")
            ).write.partitionBy("batch").parquet(temp_dir)
            reader = trigger_df.sparkSession.read.schema(trigger_df.schema)
            for batch_id in range(
                split_plan["first_id"], split_plan["first_id"] + split_plan["n_batches"]
            ):
                self.handle(reader.parquet(f"{temp_dir}/batch={batch_id}"), batch_id)

    def _stored_cut(self, trigger_id: int) -> dict | None:
        storage = self.lake.storage
        plan_path = self.state_path(f"cuts/{trigger_id}.json")
        return (
            json.loads(storage.read_text(plan_path))
            if storage.exists(plan_path)
            else None
        )

    def _new_cut(
        self, trigger_df: DataFrame, trigger_id: int, batch_size: int | None
    ) -> dict:
        previous_plan = self._stored_cut(trigger_id - 1)
        split_plan = {
            "first_id": (
                previous_plan["first_id"] + previous_plan["n_batches"]
                if previous_plan
                else trigger_id
            ),
            "n_batches": (
                max(ceil(trigger_df.distinct().count() / batch_size), 1)
                if batch_size
                else 1
            ),
            "batch_size": batch_size,
        }
        self.lake.storage.create_text(
            self.state_path(f"cuts/{trigger_id}.json"), json.dumps(split_plan)
        )
        return split_plan


class ArchiveConsumer:
    """A consumer that appends a stream to its own Parquet table with exactly-once semantics."""

    def __init__(self, lake: Lake, name: str, stream: DataFrame) -> None:
        self._lake = lake
        self._stream = stream
        self._folder = lake.state_path(name, "output")
        self._progress = lake.state_path(name, "progress")

    def start(self, poll_seconds: float | None = None) -> StreamingQuery:
        """Start the query in the background, resuming from the last checkpoint."""
        return (
            _build_stream_writer(self._stream, self._progress, poll_seconds)
            .format("parquet")
            .start(self._folder)
        )

    def run(self, poll_seconds: float | None = None) -> None:
        """Resume from the last checkpoint and run until drained, or continuously if ``poll_seconds`` is set."""
        self.start(poll_seconds).awaitTermination()

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        return self._lake.spark.read.schema(self._stream.schema).parquet(self._folder)

    def stream(self) -> DataFrame:
        """Read the table as a stream for a downstream consumer."""
        return self._lake.spark.readStream.schema(self._stream.schema).parquet(
            self._folder
        )
