"""A published table with one row per key, maintained by upserts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.merges import get_latest_per_key, upsert
from quayside.sinks.lake import Lake
from quayside.sources.queue import FolderQueue


@dataclass(frozen=True)
class KeyedTable:
    """The published table ``name``, deduplicated to the row with the latest ``changed_at`` for each ``key``.

    Staged rows carry a ``row_id``, which is stored in the table; it is null for rows that were published directly.
    Timestamp ties go to the directly published row, then to the highest id. Upserts are therefore idempotent and
    independent of how staged rows are ordered or batched.

    :meth:`add` writes each batch as a delta alongside the table, immediately visible to :meth:`read`
    (merge-on-read). Deltas are compacted into the catalog table once their size reaches ``fold_share`` of the
    table's or their count reaches ``max_batches``, so write cost scales with batch size rather than table size.
    """

    lake: Lake
    name: str
    key: str
    changed_at: str
    row_id: str = "row_id"
    fold_share: float = 0.1
    max_batches: int = 1000

    def read(self) -> DataFrame:
        """Read the table with all pending delta batches merged in."""
        published_df = self._published()
        return (
            self._merged(published_df, self._batches(published_df).read())
            if self._n_batches()
            else published_df
        )

    def rejected(self, staged_df: DataFrame) -> DataFrame:
        """Return the staged rows with a null key or change timestamp, adding a ``reason`` column."""
        reason = F.when(F.isnull(self.key), "no_key").when(
            F.isnull(self.changed_at), "no_change_time"
        )
        return staged_df.withColumn("reason", reason).where("reason IS NOT NULL")

    def add(self, staged_df: DataFrame) -> None:
        """Atomically upsert staged rows that have a key and timestamp, compacting only if a threshold is reached."""
        storage = self.lake.storage
        published_df = self._published()
        self._batches(published_df).send(
            self._latest(self._accepted(staged_df, published_df))
        )
        table_bytes = storage.size(self.lake.path(self.lake.receipt(self.name).folder))
        if (
            self._n_batches() >= self.max_batches
            or storage.size(self._batch_folder()) >= self.fold_share * table_bytes
        ):
            self.fold()

    def fold(self) -> None:
        """Compact any pending delta batches by rewriting the catalog table."""
        if self._n_batches():
            self.lake.replace(self.read(), self.name)

    def merge(self, staged_df: DataFrame) -> DataFrame:
        """Upsert staged rows that have a key and timestamp directly into the catalog table, and return the table."""
        target_df = self.read()
        return self.lake.replace(
            self._merged(target_df, self._accepted(staged_df, target_df)), self.name
        )

    def _published(self) -> DataFrame:
        df = self.lake.table(self.name)
        return (
            df
            if self.row_id in df.columns
            else df.withColumn(self.row_id, F.lit(None).cast("bigint"))
        )

    def _accepted(self, staged_df: DataFrame, target_df: DataFrame) -> DataFrame:
        return staged_df.dropna(subset=[self.key, self.changed_at]).to(target_df.schema)

    def _latest(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(
            df,
            [self.key],
            F.struct(self.changed_at, F.isnull(self.row_id), self.row_id),
        )

    def _merged(self, target_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return upsert(target_df, changes_df, self.key, self._latest)

    def _batch_folder(self) -> str:
        """Return the current generation's delta directory. Committing a new generation supersedes all its deltas."""
        return self.lake.state_path(
            f"changes-{self.name}", str(self.lake.receipt(self.name).generation)
        )

    def _batches(self, published_df: DataFrame) -> FolderQueue:
        return FolderQueue(self.lake.spark, self._batch_folder(), published_df.schema)

    def _n_batches(self) -> int:
        return len(self.lake.storage.names(self._batch_folder()))
