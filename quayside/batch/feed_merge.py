"""Incremental feed load: stage new deliveries, validate them, and upsert the valid ones into a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.declared import Schema, bind_by_name, cast_strictly
from quayside.operators.feeds import Deliveries, feed_files
from quayside.operators.joins import lookup_join
from quayside.operators.merges import get_latest_per_key, upsert
from quayside.operators.pinning import MaterializedFrame, pin
from quayside.operators.rules import validate_files
from quayside.sinks.lake import Lake
from quayside.sources.store import ARRIVAL_ORDER, ObjectStore


def union_with_schema(
    deliveries: Deliveries, valid_files: MaterializedFrame, schema: Schema
) -> DataFrame:
    """Union the records of the valid files under one schema, regardless of column order or header formatting.

    Values that fail to cast become null and are counted in ``n_misfits``.
    """
    untyped_df = bind_by_name(
        deliveries.records, valid_files.rows, list(schema), carry=["last_modified"]
    )
    typed_df = cast_strictly(untyped_df, schema)
    return typed_df.withColumn("n_misfits", F.size("failed_columns")).drop(
        "failed_columns", "raw"
    )


def _verdicts(
    deliveries: Deliveries, valid_files: MaterializedFrame, rules: DataFrame
) -> DataFrame:
    """Return each file's quarantine ``reason``, which is null if the file can be merged."""
    results = validate_files(deliveries.records, valid_files.rows, rules)
    failed = (
        results.where("NOT file_passed")
        .selectExpr("object_id", "'failed_validation' AS failure")
        .distinct()
    )
    return (
        deliveries.files.rows.join(
            valid_files.rows.select("object_id", "n_records"), "object_id", "left"
        )
        .join(failed, "object_id", "left")
        .selectExpr("object_id", "IF(n_records IS NULL, 'unsound', failure) AS reason")
    )


def merge_feed(
    lake: Lake,
    store: ObjectStore,
    feed: str,
    schema: Schema,
    key: str,
    rules: DataFrame,
) -> DataFrame:
    """Upsert the feed's unmerged files into the table named after the feed, and return that table.

    For each key, the last record of the latest file is kept, and ``n_versions`` counts all merged records.
    The table's receipt references the list of merged files, so both are committed atomically and reruns never
    merge a file twice. Quarantined files are listed in ``<feed>_held_files`` and rows with a null key in
    ``<feed>_keyless_rows``.
    """
    receipt = lake.receipt(feed)
    files = feed_files(lake.private_copy(store).listing(), feed)
    already_merged = files.select("object_id").limit(0)
    if receipt:
        already_merged = lake.spark.read.parquet(
            lake.path(receipt.properties["merged_files"])
        )

    deliveries = Deliveries(store, files.join(already_merged, "object_id", "anti"))
    valid_files = deliveries.sound()
    staged_df = lake.replace(
        union_with_schema(deliveries, valid_files, schema), f"{feed}_holding"
    )
    validation_results = pin(_verdicts(deliveries, valid_files, rules))
    accepted_files = validation_results.where("reason IS NULL").select("object_id")
    accepted_df = lookup_join(staged_df, accepted_files, "object_id", "semi")

    lake.replace(
        validation_results.rows.where("reason IS NOT NULL"), f"{feed}_held_files"
    )
    null_key_df = accepted_df.where(F.isnull(key)).withColumn("reason", F.lit("no_key"))
    if receipt:
        previous_null_key_df = lookup_join(
            lake.table(f"{feed}_keyless_rows"), already_merged, "object_id", "semi"
        )
        null_key_df = null_key_df.unionByName(previous_null_key_df)
    lake.replace(null_key_df, f"{feed}_keyless_rows")

    def deduplicate(versions: DataFrame) -> DataFrame:
        return get_latest_per_key(
            versions,
            [key],
            F.struct(*ARRIVAL_ORDER, "record_no"),
            summed=["n_versions"],
        )

    updates = accepted_df.where(F.isnotnull(key)).select(
        *schema, *ARRIVAL_ORDER, "record_no", F.expr("1L AS n_versions")
    )
    manifest_dir = lake.storage.new_folder(lake.state_path("merge", feed), "files")
    already_merged.union(accepted_files.rows).write.parquet(manifest_dir)
    merged_df = (
        upsert(lake.table(feed), updates, key, deduplicate)
        if receipt
        else deduplicate(updates)
    )
    return lake.replace(
        merged_df, feed, properties={"merged_files": lake.location_of(manifest_dir)}
    )
