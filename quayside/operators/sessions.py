"""Sessionize each folder's uploads into deliveries, separated by gaps of inactivity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions import times
from quayside.operators.joins import lookup_join


def deliveries(uploads: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Return one row per session of distinct uploads to a ``head_path``. A gap over ``max_gap_seconds`` starts a new one.

    A session window would sort all uploads of a busy folder in one task. Instead, uploads are bucketed into time
    slots as long as the maximum gap, so no session boundary can fall between uploads in the same slot. The window
    then processes one row per slot: with a two-minute gap, at most 720 per folder per day, regardless of volume.
    """
    max_gap_micros = max_gap_seconds * times.MICROS_PER_SECOND
    bucketed_uploads = uploads.withColumn(
        "micros", times.epoch_micros(F.col("received_at"))
    ).selectExpr("*", f"micros - pmod(micros, {max_gap_micros}) AS slot")
    slot_window = Window.partitionBy("head_path").orderBy("slot")
    gap_micros = F.col("first") - F.lag("last").over(slot_window)
    slot_sessions = (
        bucketed_uploads.groupBy("head_path", "slot")
        .agg(F.min("micros").alias("first"), F.max("micros").alias("last"))
        .withColumn("starts", gap_micros > max_gap_micros)
        .select(
            "head_path",
            "slot",
            F.count_if("starts").over(slot_window).alias("delivery_no"),
        )
    )
    return (
        lookup_join(bucketed_uploads, slot_sessions, ["head_path", "slot"])
        .groupBy("head_path", "delivery_no")
        .agg(
            F.min("received_at").alias("started_at"),
            F.max("received_at").alias("ended_at"),
            F.count("*").alias("n_uploads"),
            F.count_distinct("full_file_path").alias("n_files"),
            F.max("message_id").alias("last_message_id"),
        )
        .drop("delivery_no")
    )
