"""Jobs that consume the notification stream for purposes other than ingestion.

The jobs that exercise stop and resume behaviour replay the notifications through a dedicated queue, in
batches ordered by arrival time, and therefore always run in a scratch lake.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import times
from quayside.operators import notifications
from quayside.sinks.lake import Lake
from quayside.sources.queue import FolderQueue
from quayside.sources.tables import read_table, stream_table
from quayside.streaming.consumer import (
    ArchiveConsumer,
    consume,
    deduplicate_stream,
    run_with_restarts,
)
from quayside.streaming.monitors import (
    DeliveryTracker,
    ObjectInventory,
    UploadVolumeMonitor,
    create_message_archive,
)


def _replay_notifications(
    lake: Lake, data_dir: str, n_lots: int
) -> tuple[FolderQueue, Iterator[int]]:
    """Return a new queue and an iterator that enqueues the next batch of notifications on each iteration."""
    queue = FolderQueue(lake.spark, lake.state_path("replay", "queue"))
    messages = read_table(lake.spark, data_dir, "notifications")
    return queue, queue.replay(
        messages, times.epoch_micros(F.col("received_at")), n_lots
    )


def stream_etag_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate uploads by eTag and return the first occurrence of each.

    Duplicates are dropped no matter how late they arrive, including after a restart.
    """
    lake = Lake.scratch(spark)
    queue, batches = _replay_notifications(lake, data_dir, n_lots=2)
    uploads = notifications.decode(queue.stream()).where(notifications.is_upload())
    consumer = ArchiveConsumer(
        lake,
        "new-etags",
        deduplicate_stream(
            uploads.select("etag", "message_id", "full_file_path"), "etag"
        ),
    )
    for _ in batches:
        consumer.run()
    return consumer.read()


def stream_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out every message to three consumers, one of which stops early and catches up after the others.

    Returns the delivery count per consumer and message.
    """
    lake = Lake.scratch(spark)
    queue, batches = _replay_notifications(lake, data_dir, n_lots=2)
    consumers = {
        name: ArchiveConsumer(lake, name, queue.stream())
        for name in ("load", "register", "reload")
    }
    for batch_no in batches:
        active_queries = [
            consumer.start()
            for name, consumer in consumers.items()
            if batch_no == 1 or name != "register"
        ]
        for query in active_queries:
            query.awaitTermination()
    consumers["register"].run()
    outputs = (
        consumer.read().withColumn("consumer", F.lit(name))
        for name, consumer in consumers.items()
    )
    return (
        reduce(DataFrame.union, outputs)
        .groupBy("consumer", "message_id")
        .agg(
            F.count("*").alias("n_deliveries"),
            F.max(F.length("body")).alias("body_length"),
        )
    )


def stream_drain_and_resume(
    spark: SparkSession, data_dir: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Simulate scheduled consumption and return the message archive.

    Three runs each archive the available messages and stop. A fourth run finds no new messages.
    """
    lake = Lake.scratch(spark)
    queue, batches = _replay_notifications(lake, data_dir, n_lots=3)
    for run_no in batches:
        create_message_archive(
            lake, queue.unordered_stream(max_files_per_batch), run_no
        ).run()
    archive = create_message_archive(
        lake, queue.unordered_stream(max_files_per_batch), run_no=4
    )
    archive.run()
    return archive.read()


def stream_handler_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject one failure into a handler that records uploads, to show that the stream restarts without data loss.

    Returns upload statistics per principal, deduplicated so that the retried batch is counted once.
    """
    lake = Lake.scratch(spark)
    queue, batches = _replay_notifications(lake, data_dir, n_lots=2)
    schema = "message_id BIGINT, received_at TIMESTAMP_NTZ, principal STRING, full_file_path STRING"
    output_queue = FolderQueue(spark, lake.state_path("handler", "records"), schema)
    injected_errors = [
        RuntimeError("Failure drill: the handler fails after recording a batch")
    ]

    def record_uploads(batch: DataFrame, _batch_id: int) -> None:
        uploads = notifications.decode(batch).where(notifications.is_upload())
        output_queue.send(
            uploads.selectExpr(
                "message_id", "received_at", "`user` AS principal", "full_file_path"
            )
        )
        if injected_errors:
            raise injected_errors.pop()

    checkpoint_path = lake.state_path("handler", "progress")
    for _ in batches:
        run_with_restarts(
            lambda: consume(queue.stream(), record_uploads, checkpoint_path),
            delay_seconds=0,
            max_restarts=1,
        )
    return (
        output_queue.read()
        .distinct()
        .groupBy("principal")
        .agg(
            F.count("*").alias("n_uploads"),
            F.count_distinct("full_file_path").alias("n_files"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )


def stream_object_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an object inventory from create and remove events, which may be late, duplicated or out of order."""
    inventory = ObjectInventory(Lake.of_session(spark))
    inventory.run(stream_table(spark, data_dir, "notifications"))
    return inventory.table.read().drop("sequencer", "record_no")


def stream_upload_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate upload count, bytes and delivery delay by dataset and event-time hour."""
    monitor = UploadVolumeMonitor(Lake.of_session(spark))
    monitor.run(stream_table(spark, data_dir, "notifications"))
    return monitor.table.read()


def stream_delivery_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each folder's uploads into deliveries, and request one reload per delivery instead of per file."""
    tracker = DeliveryTracker(Lake.of_session(spark))
    tracker.run(stream_table(spark, data_dir, "notifications"))
    tracker.flush()
    return tracker.deliveries()
