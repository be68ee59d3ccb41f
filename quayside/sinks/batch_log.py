"""Append-only Parquet tables with exactly-once micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.storage import Storage

COMPACTION_FACTOR = 16


class _LogSegment(NamedTuple):
    """Batch ids ``first`` to ``last``: a single batch at level 0, otherwise a compaction of the level below."""

    first: int
    last: int
    level: int


class BatchLog:
    """A directory with one atomically written ``batch=<id>`` partition per micro-batch.

    Set ``pack_size`` to enable tiered compaction if the log is read on every batch. That many batches are compacted
    into one segment, that many segments into a larger one, and so on. Reads use the largest segments, so the number
    of directories scanned grows logarithmically with the batch count. The original batches are retained for replays
    and streaming reads, and must be appended in id order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        pack_size: int = 0,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._pack_size = pack_size
        self._storage = Storage(spark)
        self._storage.make_folder(folder)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently. If the batch id already exists, as in a replay, the stored data is kept."""
        if any(batch_id <= segment.last for segment in self._packs()) and not self.has(
            batch_id
        ):
            raise ValueError(f"Batch {batch_id} comes after later ones were packed.")
        typed_df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )
        self._store(typed_df, self._batch_folder(batch_id))
        if self._pack_size > 1:
            self._pack()

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been appended."""
        return self._storage.exists(self._batch_folder(batch_id))

    def read(self) -> DataFrame:
        """Read all rows in the log."""
        return self._rows(self._parts()).drop("batch")

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single appended batch."""
        return self.spark.read.schema(self.schema).parquet(self._batch_folder(batch_id))

    def read_before(self, batch_id: int, since: int = 0) -> DataFrame:
        """Read the batches in ``[since, batch_id)``. A replayed batch sees the same rows as its first attempt."""
        segments = [
            segment
            for segment in self._parts()
            if segment.last >= since and segment.first < batch_id
        ]
        return (
            self._rows(segments)
            .where(f"batch >= {since} AND batch < {batch_id}")
            .drop("batch")
        )

    def last_batch_id(self) -> int:
        """Return the latest batch id, or -1 if the log is empty."""
        return max(self._batch_ids(), default=-1)

    def stream(self) -> DataFrame:
        """Return the log as a streaming DataFrame for downstream consumers."""
        return (
            self.spark.readStream.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(self.folder)
        )

    def _batch_ids(self) -> list[int]:
        names = self._storage.names(self.folder)
        return sorted(
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        )

    def _packs(self) -> list[_LogSegment]:
        return [
            _LogSegment(*map(int, name.split("_")))
            for name in self._storage.names(f"{self.folder}/_packs")
        ]

    def _parts(self) -> list[_LogSegment]:
        """Return the largest non-overlapping segments that cover every batch, ordered by batch id."""
        candidates = self._packs() + [
            _LogSegment(batch_id, batch_id, 0) for batch_id in self._batch_ids()
        ]
        segments = []
        for segment in sorted(
            candidates, key=lambda segment: (segment.first, -segment.level)
        ):
            if not segments or segment.first > segments[-1].last:
                segments.append(segment)
        return segments

    def _pack(self, level: int = 0) -> None:
        """Compact a level once it has ``pack_size`` segments. A later call finishes any interrupted compaction."""
        segments = [segment for segment in self._parts() if segment.level == level]
        if len(segments) >= self._pack_size:
            compacted = _LogSegment(segments[0].first, segments[-1].last, level + 1)
            self._store(
                self._rows(segments).hint("rebalance"), self._pack_folder(compacted)
            )
            self._pack(level + 1)

    def _rows(self, segments: Sequence[_LogSegment]) -> DataFrame:
        """Read the given segments, including the ``batch`` column."""
        schema = StructType([*self.schema]).add("batch", "long").toNullable()
        dfs = []
        if batch_paths := [
            self._batch_folder(segment.first)
            for segment in segments
            if not segment.level
        ]:
            dfs.append(
                self.spark.read.schema(schema)
                .option("basePath", self.folder)
                .parquet(*batch_paths)
            )
        if compacted_paths := [
            self._pack_folder(segment) for segment in segments if segment.level
        ]:
            dfs.append(self.spark.read.schema(schema).parquet(*compacted_paths))
        return (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else self.spark.read.schema(schema).parquet().limit(0)
        )

    def _store(self, df: DataFrame, folder: str) -> None:
        with self._storage.workspace(self.folder) as temp_dir:
            df.write.parquet(temp_dir)
            self._storage.move_if_free(temp_dir, folder)

    def _pack_folder(self, segment: _LogSegment) -> str:
        return f"{self.folder}/_packs/{segment.first}_{segment.last}_{segment.level}"

    def _batch_folder(self, batch_id: int) -> str:
        return f"{self.folder}/batch={batch_id}"


class IncrementalTable:
    """A keyed table updated by every micro-batch, at a cost proportional to batch size rather than table size.

    ``combine_fn`` aggregates to one row per key. It must be associative and commutative, giving the same result
    however its input was partially aggregated. Each batch writes only its own aggregated rows, and reads merge
    those deltas with the latest snapshot. A full snapshot is written every ``snapshot_every`` batches.
    """

    def __init__(
        self,
        log: BatchLog,
        combine_fn: Callable[[DataFrame], DataFrame],
        snapshot_every: int = 50,
    ) -> None:
        self._log = log
        self._combine = combine_fn
        self._snapshot_every = snapshot_every

    def update(self, df: DataFrame, batch_id: int) -> None:
        """Apply a batch that has the table's columns. Replaying a batch is a no-op."""
        if batch_id > 0 and batch_id % self._snapshot_every == 0:
            df = df.unionByName(self._stored_up_to(batch_id - 1))
        self._log.append(self._combine(df), batch_id)

    def read(self) -> DataFrame:
        """Read the table as of the latest batch."""
        return self._combine(self._stored_up_to(self._log.last_batch_id()))

    def _stored_up_to(self, batch_id: int) -> DataFrame:
        return self._log.read_before(
            batch_id + 1, since=batch_id - batch_id % self._snapshot_every
        )
