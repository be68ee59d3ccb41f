"""Jobs that load landed files into published tables, then read the tables back to report on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.batch.backfill import SOURCE_COLUMN, backfill
from quayside.batch.load_by_key import process_load_requests
from quayside.batch.source_files import export_sources
from quayside.functions import paths
from quayside.operators.csv_files import read_headers, filter_valid_files
from quayside.operators.joins import lookup_join
from quayside.operators.pinning import checkpoint, pin
from quayside.operators.routing import Layout
from quayside.sinks.catalog_lake import SESSION_CATALOG, open_lake
from quayside.sinks.lake import Lake
from quayside.sinks.per_table import for_each_table
from quayside.sinks.read_back import describe_columns, describe_sources, describe_tables
from quayside.sinks.typed_files import describe_typed_files
from quayside.sources.store import (
    ADDRESS_COLUMNS,
    TableStore,
    landed,
    get_latest_objects,
)
from quayside.sources.tables import read_table, stream_table
from quayside.streaming.ingest import Ingest, IngestOptions, VersionedIngest
from quayside.streaming.reload import FolderReload

_COLUMN_REPORT = [
    "column_no",
    "column_name",
    "column_type",
    "n_rows",
    "n_nulls",
    "n_distinct",
]
_PRODUCTION = IngestOptions(
    Layout(shared_bucket=True), keep_staging=False, delete_source=True
)


def _run_ingest(
    spark: SparkSession, data_dir: str, options: IngestOptions = IngestOptions()
) -> Ingest:
    ingest = Ingest(Lake.of_session(spark), TableStore.open(spark, data_dir), options)
    ingest.run(stream_table(spark, data_dir, "notifications"))
    return ingest


def _describe_published_columns(ingest: Ingest) -> DataFrame:
    tables = ingest.tables()
    return tables.drop("n_rows").join(describe_columns(ingest.lake, tables), "name")


def _validate_notified_objects(ingest: Ingest) -> DataFrame:
    """Flag whether each object at a notified path is valid CSV (``is_sound``).

    Includes older objects at the same path for which no load was attempted.
    """
    ledger = ingest.ledger.read()
    attempted = ledger.where("object_id IS NOT NULL").groupBy("object_id", "source")
    attempted = checkpoint(
        attempted.agg(F.expr("bool_and(status <> 'bad_csv') AS is_sound"))
    )
    listing = ingest.store.listing().withColumn("source", paths.join(*ADDRESS_COLUMNS))
    older_objects = pin(
        listing.join(attempted, "source", "semi")
        .join(attempted, "object_id", "anti")
        .select("object_id", *ADDRESS_COLUMNS)
    )
    if not older_objects.max_rows:
        return attempted.drop("source")
    records = ingest.store.records(older_objects)
    validated = older_objects.rows.join(
        filter_valid_files(records, read_headers(records)), "object_id", "left"
    )
    return attempted.drop("source").union(
        validated.select("object_id", F.isnotnull("header"))
    )


def event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main ingest job, which publishes each notified CSV file as a typed table named after its path.

    Only the first valid file for each table name is loaded. Returns one row per column of each table.
    """
    columns = _describe_published_columns(_run_ingest(spark, data_dir))
    return columns.select("target_table", "location", "message_id", *_COLUMN_REPORT)


def event_ingest_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest in overwrite mode: the latest valid upload for each table replaces its data and schema."""
    columns = _describe_published_columns(
        _run_ingest(spark, data_dir, IngestOptions(overwrite=True, keep_staging=False))
    )
    return columns.select("target_table", "message_id", "object_id", *_COLUMN_REPORT)


def event_ingest_with_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with production settings: use a shared bucket, clean up staging, and delete published source files.

    Returns for each notified object whether it was deleted or why it was kept.
    """
    ingest = _run_ingest(spark, data_dir, _PRODUCTION)
    tables = ingest.tables()
    published = tables.drop("n_rows").join(
        describe_tables(ingest.lake, tables).select("name", "n_rows"), "name"
    )
    return (
        _validate_notified_objects(ingest)
        .withColumn("kept", F.expr("IF(is_sound, 'kept_exists', 'kept_bad_csv')"))
        .join(
            ingest.store.deleted().selectExpr("object_id", "'deleted' AS deleted"),
            "object_id",
            "left",
        )
        .join(published, "object_id", "left")
        .selectExpr(
            "object_id",
            "coalesce(deleted, kept) AS outcome",
            "target_table",
            "location",
            "n_rows",
        )
    )


def event_ingest_versioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every delivery as a table version named after its folder. Returns one row per version."""
    lake = Lake.of_session(spark)
    ingest = VersionedIngest(lake, TableStore.open(spark, data_dir))
    ingest.run(stream_table(spark, data_dir, "notifications"))
    table_keys = ["dataset", "table_name"]
    versions = ingest.versions().select(
        *table_keys, "version", "message_id", "object_id", "folder"
    )
    latest_ids = versions.groupBy(*table_keys).agg(
        F.max("message_id").alias("newest_id")
    )
    return (
        describe_typed_files(lake, lookup_join(versions, latest_ids, table_keys))
        .withColumn("is_current", F.expr("message_id = newest_id"))
        .drop("folder", "newest_id")
    )


def load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest and return its ledger: each message's sender and status, including why a load failed."""
    ledger = _run_ingest(spark, data_dir).ledger.read()
    return ledger.select(
        "message_id",
        "received_at",
        "status",
        "principal",
        "etag",
        "target_table",
        "object_id",
        "n_rows",
    )


def stream_table_announcements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest and notify downstream consumers of each new table exactly once. Returns the announcements."""
    announcer = _run_ingest(spark, data_dir).announcer()
    announcer.run()
    return announcer.read()


def catalog_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate catalog loss in a scratch lake: ingest, unmount the tables, and restore them from storage alone."""
    lake = Lake.scratch(spark)
    ingest = Ingest(lake, TableStore.open(spark, data_dir))
    ingest.run(stream_table(spark, data_dir, "notifications"))
    for_each_table(ingest.loaded(), lambda load: lake.unmount(load.target_table))

    # Use a different prefix so the catalog has no entries for the lake's namespaces or staging tables.
    restarted_lake = Lake(spark, lake.root, f"{lake.prefix}restarted_")
    tables = restarted_lake.recover()
    restored = tables.join(describe_tables(restarted_lake, tables), "name")
    return restored.selectExpr(
        "name AS target_table", "location", "column_names", "column_types", "n_rows"
    )


def source_catalog_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest and export the published tables' metadata as one YAML source file per dataset."""
    ingest = _run_ingest(spark, data_dir)
    return export_sources(ingest.lake, ingest.tables())


def batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the load-by-key requests, loading each into a new table, and return the outcome of each request."""
    lake = Lake.of_session(spark)
    outcomes = process_load_requests(
        lake,
        TableStore.open(spark, data_dir),
        read_table(spark, data_dir, "ingest_requests"),
    )
    tables = describe_tables(
        lake, outcomes.where("status = 'loaded'").selectExpr("target_table AS name")
    )
    return outcomes.join(
        tables.withColumnRenamed("name", "target_table"), "target_table", "left"
    ).select(
        "request_id",
        "status",
        "target_table",
        "location",
        "n_rows",
        "column_names",
        "column_types",
        "source_deleted",
        "staging_kept",
    )


def folder_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """On each upload, fully reload the dataset's table from the notified folder. Returns one row per column."""
    reloader = FolderReload(Lake.of_session(spark), TableStore.open(spark, data_dir))
    reloader.run(stream_table(spark, data_dir, "notifications"))
    tables = reloader.tables()
    return tables.join(describe_columns(reloader.lake, tables), "name").drop(
        "name", "n_distinct"
    )


def bucket_backfill(
    spark: SparkSession, data_dir: str, provider: str = "orc"
) -> DataFrame:
    """Backfill all deliveries of each feed into one typed table in the session catalog, in ``provider`` format.

    Reads the tables back and returns one row per feed column, with the table format and the number of source
    files that have a non-null value in that column.
    """
    session_lake = Lake.of_session(spark)
    lake = open_lake(
        spark, session_lake.root, SESSION_CATALOG, provider, session_lake.prefix
    )
    tables = backfill(lake, TableStore.open(spark, data_dir)).where("status = 'loaded'")
    columns = describe_columns(lake, tables).join(
        describe_sources(lake, tables, SOURCE_COLUMN), ["name", "column_no"]
    )
    count_columns = "n_rows", "n_nulls", "n_distinct", "n_files"
    return columns.selectExpr(
        "name AS target_table",
        "column_name",
        "column_type",
        "table_format",
        *count_columns,
    )


def shared_store_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the landing bucket with the load-by-key requests and then the ingest, and report each object's outcome.

    The jobs run as if in separate processes. They share only the lake's storage, which is enough to make a
    source deletion by one job visible to the others.
    """
    lake = Lake.scratch(spark)
    listing = checkpoint(
        get_latest_objects(read_table(spark, data_dir, "store_objects"))
    )

    def reopen_lake_and_store() -> tuple[Lake, TableStore]:
        return Lake(spark, lake.root, lake.prefix), TableStore(
            listing, read_table(spark, data_dir, "csv_records")
        )

    requests = process_load_requests(
        *reopen_lake_and_store(), read_table(spark, data_dir, "ingest_requests")
    ).where("source_deleted")
    ingest = Ingest(*reopen_lake_and_store(), _PRODUCTION)
    ingest.run(stream_table(spark, data_dir, "notifications"))
    remaining = (
        Lake.private_copy(*reopen_lake_and_store())
        .listing()
        .selectExpr("object_id", "true AS is_listed")
    )

    deletions = checkpoint(
        requests.selectExpr(
            "object_id",
            "'request' AS deleted_by",
            "request_id AS trigger_id",
            "target_table AS name",
        ).union(
            ingest.loaded().selectExpr(
                "object_id", "'event'", "message_id", "target_table"
            )
        )
    )
    deletion_columns = "deleted_by", "trigger_id", "name AS target_table", "n_rows"
    return (
        landed(listing)
        .join(remaining, "object_id", "left")
        .join(
            deletions.join(describe_tables(lake, deletions), "name"),
            "object_id",
            "left",
        )
        .selectExpr(
            "object_id",
            "object_key",
            "is_listed IS TRUE AS is_listed",
            *deletion_columns,
        )
    )
