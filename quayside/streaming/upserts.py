"""Streaming upserts of staged rows into a published table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quayside.sinks.batch_log import BatchLog
from quayside.sinks.keyed_table import KeyedTable
from quayside.streaming.consumer import Consumer


class StreamingUpsert(Consumer):
    """Upserts each micro-batch into a keyed table. Late and duplicate rows never overwrite newer data."""

    def __init__(self, table: KeyedTable, staged_schema: StructType) -> None:
        super().__init__(table.lake, f"upsert-{table.name}")
        self.table = table
        rejected_schema = StructType([*staged_schema]).add("reason", "string")
        self.quarantine = BatchLog(
            self.lake.spark, self.state_path("quarantine"), rejected_schema
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.quarantine.append(self.table.rejected(batch), batch_id)
        self.table.add(batch)

    def run(self, stream: DataFrame, poll_seconds: float | None = None) -> None:
        """Run :meth:`Consumer.run`, then merge all batches into the catalog table, including an interrupted run's."""
        super().run(stream, poll_seconds)
        self.table.fold()
