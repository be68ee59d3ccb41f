"""Update the eTag registry from notifications, and backfill notifications that were lost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions import times
from quayside.operators import notifications
from quayside.operators.ordering import OrderedRows
from quayside.operators.pinning import checkpoint
from quayside.operators.reconciliation import find_unregistered_objects
from quayside.sinks.batch_log import BatchLog
from quayside.sinks.lake import Lake
from quayside.sinks.register import Register, has_valid_etag_length
from quayside.sources.queue import FolderQueue
from quayside.sources.store import ARRIVAL_ORDER
from quayside.streaming.consumer import Consumer

SWEEP_PRINCIPAL = "sweep"

_FIRST_SWEEP_ID = -(2**62)
_QUARANTINE_SCHEMA = (
    "message_id BIGINT, received_at TIMESTAMP_NTZ, reason STRING, body STRING"
)


class Registration(Consumer):
    """Adds the eTag of every notified CSV object to the registry, unless it is already registered."""

    def __init__(self, lake: Lake, registry: Register, name: str = "register") -> None:
        super().__init__(lake, name)
        self.register = registry
        self.quarantine = BatchLog(
            lake.spark, self.state_path("quarantine"), _QUARANTINE_SCHEMA
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        reason = F.when(~notifications.is_upload(), F.col("status")).when(
            ~has_valid_etag_length(), "etag_too_long"
        )
        messages_df = checkpoint(
            notifications.decode(batch)
            .withColumn("reason", reason)
            .selectExpr(
                "message_id",
                "received_at",
                "etag",
                "reason",
                "IF(reason IS NULL, NULL, body) AS body",
            )
        )
        self.register.add(messages_df.where("reason IS NULL").select("etag").distinct())
        self.quarantine.append(
            messages_df.where("reason IS NOT NULL").distinct(), batch_id
        )


def sweep(listing_df: DataFrame, registry: Register, queue: FolderQueue) -> DataFrame:
    """Send an upload message for each landed CSV object missing from the registry, and return the messages.

    IDs are assigned in object arrival order. They are negative and continue from earlier sweeps, so they do not
    collide with the IDs of the store's own notifications.
    """
    last_id = (
        queue.read().where("message_id < 0").agg(F.max("message_id")).first()[0]
        or _FIRST_SWEEP_ID
    )
    unregistered = OrderedRows.of(
        find_unregistered_objects(listing_df, registry.read()).where(
            has_valid_etag_length()
        ),
        [],
        ARRIVAL_ORDER,
    )
    messages_df = checkpoint(
        notifications.with_upload_body(
            unregistered.with_row_number("turn").rows, SWEEP_PRINCIPAL
        ).select(
            (F.col("turn") + last_id).alias("message_id"),
            times.to_utc_timestamp_ntz(F.current_timestamp()).alias("received_at"),
            "object_id",
            "full_file_path",
            "etag",
            "size_bytes",
            "body",
        )
    )
    queue.send(messages_df.select("message_id", "received_at", "body"))
    return messages_df
