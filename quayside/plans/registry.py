"""Jobs that maintain the eTag registry and reconcile it with the notification queue and the object store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import duplicates, notifications, reconciliation
from quayside.operators.bloom import BloomTable
from quayside.operators.joins import lookup_join
from quayside.operators.pinning import pin
from quayside.sinks.lake import Lake
from quayside.sinks.register import Register, load_prefilter, save_prefilter
from quayside.sources.queue import FolderQueue
from quayside.sources.store import ADDRESS_COLUMNS, TableStore, landed, landed_csv
from quayside.sources.tables import read_table, stream_table
from quayside.streaming.registration import Registration, sweep


def _tables(spark: SparkSession, data_dir: str, *table_names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in table_names]


def event_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the notifications into the registry and return each eTag's row count and whether it is new."""
    lake = Lake.of_session(spark)
    existing_etags_df = read_table(spark, data_dir, "etag_register")
    registry = Register(lake, start_from=existing_etags_df)
    Registration(lake, registry).run(stream_table(spark, data_dir, "notifications"))
    return (
        registry.read()
        .withColumn("is_registered", F.lit(True))
        .union(existing_etags_df.withColumn("is_registered", F.lit(False)))
        .where("etag IS NOT NULL")
        .groupBy("etag")
        .agg(
            F.count_if("is_registered").alias("n_rows"),
            F.bool_and("is_registered").alias("is_new"),
        )
    )


def register_new_etags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the registry from a notification backlog in one batch and return the newly added eTags."""
    uploads_df = notifications.uploads(
        read_table(spark, data_dir, "notifications"), "etag", "full_file_path"
    )
    etag_summary_df = uploads_df.groupBy("etag").agg(
        F.count("*").alias("n_messages"),
        F.min("message_id").alias("first_message_id"),
        F.min_by("full_file_path", "message_id").alias("first_path"),
    )
    return Register(
        Lake.of_session(spark), start_from=read_table(spark, data_dir, "etag_register")
    ).add(etag_summary_df)


def sweep_and_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover lost notifications by replaying a message for each unregistered CSV object and registering it.

    Returns the replayed messages.
    """
    lake = Lake.of_session(spark)
    registry = Register(lake, start_from=read_table(spark, data_dir, "etag_register"))
    replay_queue = FolderQueue(spark, lake.state_path("sweep", "queue"))
    message_stream = stream_table(spark, data_dir, "notifications").unionByName(
        replay_queue.stream()
    )
    registration = Registration(lake, registry, name="sweep")
    registration.run(message_stream)
    replayed_df = sweep(
        read_table(spark, data_dir, "store_objects"), registry, replay_queue
    )
    registration.run(message_stream)
    return replayed_df.drop("message_id", "received_at")


def missed_object_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed CSV objects that were never registered, and report whether each has a pending notification."""
    return reconciliation.classify_missed_objects(
        *_tables(spark, data_dir, "store_objects", "etag_register", "notifications")
    )


def register_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each eTag in the registry, queue and store to detect duplicate, missing and non-canonical values.

    Also publishes a deduplicated copy of the registry as ``registry.compacted``.
    """
    listing_df, registry_df, messages_df = _tables(
        spark, data_dir, "store_objects", "etag_register", "notifications"
    )
    Lake.of_session(spark).replace(
        registry_df.dropna().distinct(), "registry.compacted"
    )
    return reconciliation.audit_etags(listing_df, registry_df, messages_df)


def register_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a Bloom filter of the registry and use only the filter to flag uploaded eTags that may be registered."""
    lake = Lake.of_session(spark)
    save_prefilter(
        lake, BloomTable.build(read_table(spark, data_dir, "etag_register"), "etag")
    )
    uploads_df = notifications.uploads(
        read_table(spark, data_dir, "notifications"), "etag"
    )
    etag_counts_df = uploads_df.groupBy("etag").agg(F.count("*").alias("n_uploads"))
    return load_prefilter(lake).probe(etag_counts_df, "etag", "maybe_seen")


def notification_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods when the store could not reach the queue, based on consecutive objects with no notification."""
    return reconciliation.detect_outages(
        *_tables(spark, data_dir, "store_objects", "notifications")
    )


def listing_event_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find object keys where the landing bucket's listing differs from the state derived from its notifications."""
    listing_df, messages_df = _tables(spark, data_dir, "store_objects", "notifications")
    return reconciliation.find_listing_mismatches(
        listing_df,
        reconciliation.last_changes(reconciliation.extract_state_changes(messages_df)),
    )


def staging_leftover_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staging folders left by debug runs and flag those more than a week old.

    Nothing is deleted: the object keys and tables of expired folders are written to ``maintenance.expired_staging``.
    """
    listing_df = read_table(spark, data_dir, "store_objects")
    cleanup_plan = pin(reconciliation.plan_staging_cleanup(listing_df))
    expired_df = lookup_join(
        reconciliation.list_staging_files(listing_df),
        cleanup_plan.where("action = 'delete'"),
        ["dataset", "load_id"],
    )
    Lake.of_session(spark).replace(
        expired_df.select("staging_table", *ADDRESS_COLUMNS),
        "maintenance.expired_staging",
    )
    return cleanup_plan.rows


def duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match files re-uploaded under another key to their originals. The registry treats them as one file."""
    return duplicates.find_duplicate_objects(
        landed(read_table(spark, data_dir, "store_objects"))
    )


def identical_content_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group files with identical content, including those the registry treated as new because their eTags differ."""
    store = TableStore.open(spark, data_dir)
    return duplicates.find_identical_files(store.listing(), store.all_records())


def resent_delivery_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group delivery folders connected by re-sent files. Loading every folder in a group would duplicate data."""
    return duplicates.group_linked_folders(
        landed_csv(read_table(spark, data_dir, "store_objects"))
    )
