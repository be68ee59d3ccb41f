"""Reconcile the object store listing, its event notifications and the register."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions import paths, spelling
from quayside.operators import notifications
from quayside.operators.joins import lookup_join
from quayside.operators.merges import get_latest_per_key
from quayside.operators.ordering import OrderedRows
from quayside.operators.pinning import checkpoint
from quayside.operators.routing import STAGING_BUCKET, STAGING_NAMESPACE, STAGING_PREFIX
from quayside.sources.store import ADDRESS_COLUMNS, ARRIVAL_ORDER, landed, landed_csv

# An MD5 digest, followed by the part count for multipart uploads.
_CANONICAL_ETAG_PATTERN = "[0-9a-f]{32}(?:-[0-9]+)?"


def find_unregistered_objects(listing: DataFrame, register: DataFrame) -> DataFrame:
    """Return the CSV objects in the landing bucket whose eTag is not in the register."""
    objects = landed_csv(listing).select(
        "object_id", *ADDRESS_COLUMNS, "etag", "size_bytes", "last_modified"
    )
    return lookup_join(objects, register.select("etag").distinct(), "etag", "anti")


def classify_missed_objects(
    listing: DataFrame, register: DataFrame, messages: DataFrame
) -> DataFrame:
    """Classify unregistered objects by upload notification: ``queued`` (eTag match), ``stale`` (key match) or ``unannounced``."""
    uploads = notifications.decode(messages).where(notifications.is_upload())
    notified_objects = checkpoint(
        uploads.select("bucket", "src_file_path", "etag")
        .distinct()
        .toDF(*ADDRESS_COLUMNS, "etag")
    )
    queued_etags = notified_objects.selectExpr("etag", "'queued' AS by_etag").distinct()
    stale_keys = notified_objects.selectExpr(
        *ADDRESS_COLUMNS, "'stale' AS by_key"
    ).distinct()
    return (
        lookup_join(
            find_unregistered_objects(listing, register), queued_etags, "etag", "left"
        )
        .join(stale_keys, ADDRESS_COLUMNS, "left")
        .withColumn("state", F.coalesce("by_etag", "by_key", F.lit("unannounced")))
        .select("object_id", "object_key", "etag", "last_modified", "state")
    )


def audit_etags(
    listing: DataFrame, register: DataFrame, messages: DataFrame
) -> DataFrame:
    """Count each eTag's occurrences in the register, the queue and the store, and check whether it is well-formed."""
    sources = {
        "n_register_rows": register,
        "n_uploads": notifications.uploads(messages, "etag"),
        "n_objects": landed_csv(listing),
    }
    register_etags, upload_etags, object_etags = (
        df.select("etag", F.lit(name).alias("place")) for name, df in sources.items()
    )
    return (
        register_etags.union(upload_etags)
        .union(object_etags)
        .where("etag IS NOT NULL")
        .groupBy("etag")
        .agg(*(F.expr(f"count_if(place = '{name}') AS {name}") for name in sources))
        .withColumn(
            "is_canonical",
            spelling.matches_fully(F.col("etag"), _CANONICAL_ETAG_PATTERN),
        )
    )


def detect_outages(
    listing: DataFrame, messages: DataFrame, min_objects: int = 2
) -> DataFrame:
    """Find runs of consecutive landed objects, in arrival order, that have no event notification."""
    join_keys = [*ADDRESS_COLUMNS, "etag"]
    notified_objects = (
        notifications.event_log(messages)
        .selectExpr(*join_keys, "1 AS announced")
        .distinct()
    )
    objects = (
        landed(listing)
        .join(notified_objects, join_keys, "left")
        .selectExpr(
            "object_id",
            "last_modified",
            "size_bytes",
            "coalesce(announced, 0) AS announced",
        )
    )
    timeline = OrderedRows.of(objects, [], ARRIVAL_ORDER)
    # Gaps and islands: a run and the notified object that ends it share the same count of preceding notified objects.
    return (
        timeline.with_running_sum(F.col("announced"), "n_announced")
        .rows.groupBy(F.expr("n_announced - announced AS run_no"))
        .agg(
            F.expr(
                "min(IF(announced = 0, struct(last_modified, object_id), NULL)).object_id AS first_object_id"
            ),
            F.expr("min(last_modified) FILTER (WHERE announced = 0) AS started_at"),
            F.expr("max(last_modified) FILTER (WHERE announced = 0) AS ended_at"),
            F.expr("count_if(announced = 0) AS n_objects"),
            F.expr("sum(size_bytes) FILTER (WHERE announced = 0) AS total_bytes"),
            F.expr("max(last_modified) FILTER (WHERE announced = 1) AS resumed_at"),
        )
        .where(F.col("n_objects") >= min_objects)
        .drop("run_no")
    )


def extract_state_changes(messages: DataFrame) -> DataFrame:
    """Return object creation and removal events, with ``is_present`` set to true for creations."""
    return (
        notifications.event_log(messages)
        .dropna(subset=[*ADDRESS_COLUMNS, "sequencer"])
        .where(F.col("event_name").rlike(r"\As3:Object(?:Created|Removed):"))
        .withColumn("is_present", F.col("event_name").startswith("s3:ObjectCreated:"))
        .drop("event_name", "principal")
    )


def last_changes(changes: DataFrame) -> DataFrame:
    """Return the latest :func:`extract_state_changes` event per key, by the store's sequencer rather than arrival order."""
    return get_latest_per_key(
        changes, ADDRESS_COLUMNS, F.struct("sequencer", "message_id", "record_no")
    )


def find_listing_mismatches(listing: DataFrame, states: DataFrame) -> DataFrame:
    """Return the landing bucket keys where the listing disagrees with the states from :func:`last_changes`."""
    listed_objects = landed(listing).selectExpr(
        "object_key", "object_id", "last_modified", "etag AS listed_etag"
    )
    event_states = landed(states).selectExpr(
        "object_key", "is_present", "message_id", "etag AS event_etag"
    )
    finding_sql = """CASE WHEN is_present IS NULL THEN 'never_announced'
                      WHEN object_id IS NULL THEN IF(is_present, 'vanished', NULL)
                      WHEN NOT is_present THEN 'announced_removed'
                      WHEN event_etag IS DISTINCT FROM listed_etag THEN 'etag_differs' END AS finding"""
    return (
        get_latest_per_key(listed_objects, ["object_key"], F.struct(*ARRIVAL_ORDER))
        .join(event_states, "object_key", "full")
        .selectExpr(
            "object_key",
            finding_sql,
            "object_id",
            "listed_etag",
            "message_id",
            "event_etag",
        )
        .where("finding IS NOT NULL")
    )


def list_staging_files(listing: DataFrame) -> DataFrame:
    """Return the files in the staging area, with ``dataset`` and ``load_id`` parsed from their paths."""
    is_staged = spelling.matches_fully(
        F.col("object_key"), f"{STAGING_PREFIX}(?:/[^/]+){{3}}"
    )
    return listing.where(
        (F.col("bucket_name") == STAGING_BUCKET) & is_staged
    ).withColumns(
        {
            "dataset": paths.folder("object_key", 2),
            "load_id": paths.folder("object_key", 3),
        }
    )


def plan_staging_cleanup(listing: DataFrame, max_age_hours: int = 168) -> DataFrame:
    """Assign a cleanup ``action`` to each staging folder. Age is relative to the newest object in the listing."""
    reference_time = listing.select(F.max("last_modified")).scalar()
    is_expired = F.col("last_written") < reference_time - F.expr(
        f"INTERVAL {max_age_hours:d} HOURS"
    )
    return (
        list_staging_files(listing)
        .groupBy("dataset", "load_id")
        .agg(
            F.format_string(f"{STAGING_NAMESPACE}.%s_%s", "dataset", "load_id").alias(
                "staging_table"
            ),
            F.count("*").alias("n_files"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("last_modified").alias("last_written"),
        )
        .withColumn("action", F.when(is_expired, "delete").otherwise("keep"))
    )
