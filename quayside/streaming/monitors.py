"""Consumers that maintain up-to-date views of the object store and the queue. None of them drops late messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import times
from quayside.operators import notifications, reconciliation, sessions
from quayside.operators.pinning import checkpoint
from quayside.sinks.batch_log import COMPACTION_FACTOR, BatchLog, IncrementalTable
from quayside.sinks.lake import Lake
from quayside.sources.queue import FolderQueue
from quayside.streaming.consumer import ArchiveConsumer, Consumer, deduplicate_stream

LATE_AFTER_SECONDS = 120
SESSION_GAP_SECONDS = 120

_STATE_SCHEMA = (
    "bucket_name STRING, object_key STRING, is_present BOOLEAN, message_id BIGINT, event_time TIMESTAMP_NTZ, "
    "etag STRING, size_bytes BIGINT, sequencer STRING, record_no INT"
)
_VOLUME_SCHEMA = "dataset STRING, hour_start TIMESTAMP_NTZ, n_uploads BIGINT, total_bytes BIGINT, n_late BIGINT, max_delay_us BIGINT"
_UPLOAD_SCHEMA = "message_id BIGINT, received_at TIMESTAMP_NTZ, head_path STRING, full_file_path STRING"
_DELIVERY_SCHEMA = (
    "head_path STRING, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, n_uploads BIGINT, n_files BIGINT, "
    "last_message_id BIGINT"
)
_REVISION_SCHEMA = f"{_DELIVERY_SCHEMA}, weight BIGINT"


def create_message_archive(
    lake: Lake, messages: DataFrame, run_no: int
) -> ArchiveConsumer:
    """Create a consumer that archives every queue message, including the path and eTag for uploads.

    Each row records the ``run_no`` of the scheduled run that consumed it.
    """
    upload_columns = (
        F.when(notifications.is_upload(), F.col(name)).alias(name)
        for name in ("full_file_path", "etag")
    )
    archive_df = notifications.decode(messages).select(
        "message_id", "received_at", *upload_columns, F.lit(run_no).alias("run_no")
    )
    return ArchiveConsumer(lake, "archive", archive_df)


class ObjectInventory(Consumer):
    """Maintains the latest create or delete event for each object key in ``table``."""

    def __init__(self, lake: Lake, name: str = "inventory") -> None:
        super().__init__(lake, name)
        log = BatchLog(lake.spark, self.state_path("table"), _STATE_SCHEMA)
        self.table = IncrementalTable(log, reconciliation.last_changes)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.table.update(reconciliation.extract_state_changes(batch), batch_id)


def _aggregate_volumes(volumes_df: DataFrame) -> DataFrame:
    totals = (
        F.sum(name).alias(name) for name in ("n_uploads", "total_bytes", "n_late")
    )
    return volumes_df.groupBy("dataset", "hour_start").agg(
        *totals, F.max("max_delay_us").alias("max_delay_us")
    )


class UploadVolumeMonitor(Consumer):
    """Maintains upload counts, bytes and notification delay per dataset and event-time hour in ``table``."""

    def __init__(self, lake: Lake, name: str = "volume") -> None:
        super().__init__(lake, name)
        self.table = IncrementalTable(
            BatchLog(lake.spark, self.state_path("table"), _VOLUME_SCHEMA),
            _aggregate_volumes,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        event_time = F.coalesce("event_time", "received_at")
        delay_us = times.epoch_micros(F.col("received_at")) - times.epoch_micros(
            event_time
        )
        volumes_df = (
            notifications.decode(stream)
            .where("status = 'ok'")
            .select(
                "message_id",
                F.lower("dir_name").alias("dataset"),
                times.hour_start(event_time).alias("hour_start"),
                F.lit(1).alias("n_uploads"),
                F.zeroifnull("size_bytes").alias("total_bytes"),
                (delay_us > LATE_AFTER_SECONDS * times.MICROS_PER_SECOND)
                .cast("int")
                .alias("n_late"),
                delay_us.alias("max_delay_us"),
            )
        )
        return deduplicate_stream(volumes_df, "message_id")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.table.update(batch.drop("message_id"), batch_id)


def _net_delivery_changes(changelog_df: DataFrame) -> DataFrame:
    """Sum ``weight`` per delivery, dropping those whose insertion (1) is cancelled by a retraction (-1)."""
    delivery_columns = changelog_df.drop("weight").columns
    return (
        changelog_df.groupBy(*delivery_columns)
        .agg(F.sum("weight").alias("weight"))
        .where("weight <> 0")
    )


def _aggregate_time_literal(df: DataFrame, aggregate: Column) -> Column:
    """Collect a timestamp aggregate as a literal to enable predicate pushdown. It is null if ``df`` is empty."""
    return F.lit(df.agg(aggregate.cast("string")).first()[0]).cast("timestamp_ntz")


class ReloadRequests:
    """Folder reload requests, with one active request per delivery.

    ``changes`` is the changelog queue to consume. A row with a ``weight`` of 1 creates a request. When a late upload
    changes the delivery, the same row with a weight of -1 retracts it, atomically with the request that supersedes it.
    """

    def __init__(self, changes: FolderQueue) -> None:
        self.changes = changes

    def read(self) -> DataFrame:
        """Return the active requests."""
        return _net_delivery_changes(self.changes.read()).drop("weight")


class DeliveryTracker(Consumer):
    """Sessionizes each folder's uploads into deliveries and sends one reload request per delivery to ``requests``.

    A request is sent once the queue's ``received_at`` time passes the end of the delivery by more than the session
    gap. Deliveries are persisted in a table, so open ones survive a restart. A batch recomputes only those that its
    uploads can affect, which are the most recent few unless an upload arrives late.
    """

    def __init__(
        self,
        lake: Lake,
        session_gap_seconds: int = SESSION_GAP_SECONDS,
        name: str = "deliveries",
    ) -> None:
        super().__init__(lake, name)
        self.requests = ReloadRequests(
            FolderQueue(lake.spark, self.state_path("requests"), _REVISION_SCHEMA)
        )
        self._max_pause_seconds = session_gap_seconds
        self._uploads = BatchLog(
            lake.spark, self.state_path("uploads"), _UPLOAD_SCHEMA, COMPACTION_FACTOR
        )
        changelog = BatchLog(lake.spark, self.state_path("table"), _REVISION_SCHEMA)
        self._table = IncrementalTable(changelog, _net_delivery_changes)

    def deliveries(self) -> DataFrame:
        """Return all deliveries so far, including open ones."""
        return self._table.read().drop("weight")

    def flush(self) -> None:
        """Send reload requests for deliveries that are still open. Call this once the input has ended."""
        self._request(F.lit(True), F.lit(True))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self._uploads.append(
            notifications.decode(batch).where(notifications.is_upload()), batch_id
        )
        uploads_df = self._uploads.read_batch(batch_id)
        earliest = _aggregate_time_literal(uploads_df, F.min("received_at"))
        latest = _aggregate_time_literal(uploads_df, F.max("received_at"))
        ended_at = F.col("ended_at")
        session_gap = F.expr(f"INTERVAL {self._max_pause_seconds:d} SECONDS")

        is_affected = ended_at >= earliest - session_gap
        retracted_df = self.deliveries().where(is_affected)
        recompute_from = F.least(
            earliest, _aggregate_time_literal(retracted_df, F.min("started_at"))
        )
        recent_uploads_df = (
            self._uploads.read()
            .where(F.col("received_at") >= recompute_from)
            .distinct()
        )
        inserted_df = sessions.deliveries(
            recent_uploads_df, self._max_pause_seconds
        ).where(is_affected)
        changelog_df = inserted_df.withColumn("weight", F.lit(1)).unionByName(
            retracted_df.withColumn("weight", F.lit(-1))
        )
        self._table.update(changelog_df, batch_id)

        last_requested_end = _aggregate_time_literal(
            self.requests.read(), F.max("ended_at")
        )
        is_candidate = (
            is_affected | last_requested_end.isNull() | (ended_at >= last_requested_end)
        )
        self._request(is_candidate, ended_at < latest - session_gap)

    def _request(self, is_candidate: Column, is_closed: Column) -> None:
        """Send requests for closed candidate deliveries, and replace the requests of those that have changed."""
        deliveries_df = self.deliveries().where(is_candidate)
        active_df = self.requests.read().where(is_candidate)
        stale_df = checkpoint(active_df.exceptAll(deliveries_df))
        # Deliveries only grow, so a request is superseded by the delivery whose time range contains it.
        join_condition = F.expr(
            "old.head_path = new.head_path AND old.started_at BETWEEN new.started_at AND new.ended_at"
        )
        new_df = checkpoint(deliveries_df.exceptAll(active_df)).alias("new")
        ready_df = (
            new_df.where(is_closed)
            .union(new_df.join(stale_df.alias("old"), join_condition, "semi"))
            .distinct()
        )
        self.requests.changes.send(
            ready_df.selectExpr("*", "1L AS weight").union(
                stale_df.selectExpr("*", "-1L")
            )
        )
