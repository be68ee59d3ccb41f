"""Jobs that parse, validate and route upload notifications and ingest requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import notifications, profiles, routing
from quayside.operators.joins import lookup_join
from quayside.operators.pinning import checkpoint, pin
from quayside.sinks.lake import Lake
from quayside.sources.store import ADDRESS_COLUMNS, TableStore, landed_csv
from quayside.sources.tables import read_table


def _read_routable_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return notifications.filter_routable_uploads(
        read_table(spark, data_dir, "notifications"), *routing.ROUTING_FIELDS
    )


def notification_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each CSV upload notification into the nine fields used by consumers."""
    return notifications.uploads(
        read_table(spark, data_dir, "notifications"), *notifications.UPLOAD_FIELDS
    )


def notification_validation(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate each message and return its status: ``ok`` or the rejection reason.

    Rejected messages are written to ``quarantine.notifications`` with their body, or fail the job if ``strict``.
    """
    validated_df = checkpoint(
        notifications.validate_messages(read_table(spark, data_dir, "notifications"))
    )
    if strict:
        notifications.raise_on_rejection(validated_df)
    rejected_df = validated_df.where("status <> 'ok'").withColumnRenamed(
        "status", "reason"
    )
    Lake.of_session(spark).replace(rejected_df, "quarantine.notifications")
    return validated_df.drop("body")


def notification_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every record of every message to ``monitoring.events``, including records that consumers ignore."""
    events_df = notifications.event_log(
        read_table(spark, data_dir, "notifications")
    ).distinct()
    return Lake.of_session(spark).replace(events_df, "monitoring.events")


def object_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging and publish targets for each valid upload, using one bucket per dataset."""
    return routing.route_uploads(_read_routable_uploads(spark, data_dir)).select(
        "message_id",
        "source",
        "dataset",
        "target_table",
        "location",
        "load_id",
        "staging_table",
        "staging_file",
    )


def object_routes_unique_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate uploads by path and eTag, and route each to a uniquely named table in the shared bucket."""
    unique_uploads_df = routing.deduplicate_uploads(
        _read_routable_uploads(spark, data_dir)
    )
    return routing.route_uploads(
        unique_uploads_df, routing.Layout(shared_bucket=True, append_load_id=True)
    ).select(
        "full_file_path",
        "etag",
        "message_id",
        "n_messages",
        "dataset",
        "base_table",
        "base_location",
        "load_id",
        "target_table",
        "location",
    )


def target_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find target tables that multiple source files map to. Only one of those files can be loaded."""
    return routing.find_target_collisions(
        routing.route_uploads(_read_routable_uploads(spark, data_dir))
    )


def rejected_upload_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sanitised target table and the object to retry for each upload with an invalid path or identifier."""
    rejected = pin(
        notifications.decode(read_table(spark, data_dir, "notifications"))
        .where("status IN ('bad_path', 'bad_identifier')")
        .selectExpr(
            "message_id", "status AS reason", "bucket AS bucket_name", "object_key"
        )
        .distinct()
    )
    return (
        lookup_join(
            rejected.rows,
            TableStore.open(spark, data_dir).find(rejected),
            ADDRESS_COLUMNS,
            "left",
        )
        .select("message_id", "reason", "object_key", "object_id")
        .withColumn("target_table", routing.build_sanitised_target(F.col("object_key")))
        .withColumn(
            "can_retry", F.expr("object_id IS NOT NULL AND target_table IS NOT NULL")
        )
    )


def tag_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each landed CSV object, letting its tags override the dataset and version derived from its path."""
    return routing.route_by_tags(
        landed_csv(read_table(spark, data_dir, "store_objects"))
    )


def batch_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load-by-key requests, returning the validation status and target table of each."""
    return routing.route_requests(
        read_table(spark, data_dir, "ingest_requests")
    ).select(
        "request_id",
        "status",
        "dataset",
        "load_id",
        "target_table",
        "location",
        "debug",
        "ingest_delete",
    )


def approx_distinct_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct eTags uploaded to each dataset, per month and overall (``all``).

    One sketch per dataset and month is stored in ``monitoring.upload_sketches``; totals are computed by merging them.
    """
    uploads_df = notifications.filter_routable_uploads(
        read_table(spark, data_dir, "notifications"), "received_at", "dir_name", "etag"
    )
    sketches_df = Lake.of_session(spark).replace(
        profiles.build_monthly_sketches(uploads_df), "monitoring.upload_sketches"
    )
    return profiles.estimate_distinct_etags(sketches_df)
