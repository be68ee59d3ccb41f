"""Jobs that load typed staging data into published tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import paths
from quayside.operators import column_types, merges, reconciliation
from quayside.operators.routing import STAGING_NAMESPACE
from quayside.sinks.keyed_table import KeyedTable
from quayside.sinks.lake import Lake, TableExistsError
from quayside.sources.queue import FolderQueue
from quayside.sources.tables import read_table, table_path
from quayside.streaming.upserts import StreamingUpsert

logger = logging.getLogger(__name__)

_SAMPLE_VALUES = ["site_code", "analyte", "reading", "fee"]


def parquet_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the staged sample files as the external table ``par.labs_samples`` and summarise each version."""
    lake = Lake.of_session(spark)
    table_name = f"{STAGING_NAMESPACE}.labs_samples"
    lake.mount(table_name, table_path(data_dir, "staged_samples"))
    return (
        lake.table(table_name)
        .groupBy("version_no")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("sample_id").alias("n_samples"),
            F.sum("fee").alias("fee_total"),
            F.min("taken_on").alias("first_taken_on"),
            F.max("updated_at").alias("last_updated_at"),
        )
    )


def footer_type_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the DDL column list for each staged Parquet file from its footer."""
    return column_types.build_column_lists(
        read_table(spark, data_dir, "parquet_footers")
    )


def staged_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns whose SQL type differs across a feed's staged files, preventing them from sharing a schema."""
    staged_df = reconciliation.list_staging_files(
        read_table(spark, data_dir, "store_objects")
    )
    files_df = staged_df.withColumn(
        "feed", F.lower(F.concat_ws(".", "dataset", paths.stem("object_key")))
    )
    return column_types.find_type_conflicts(
        read_table(spark, data_dir, "parquet_footers"), files_df
    )


def type_normalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every column of the staged samples to one of the seven types supported by published tables."""
    return column_types.normalise_types(read_table(spark, data_dir, "staged_samples"))


def table_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to publish two tables whose names differ only in case. Only the first is published and returned."""
    lake = Lake.of_session(spark)
    for source_table, target_table in [
        ("staged_samples", "labs.samples_20"),
        ("published_samples", "LABS.Samples_20"),
    ]:
        try:
            lake.publish(
                read_table(spark, data_dir, source_table),
                target_table,
                "labs/20/samples",
            )
        except TableExistsError:
            logger.info(
                "Did not publish %s, because %s exists", source_table, target_table
            )
    return lake.table("labs.samples_20").select(
        "row_id",
        "version_no",
        "sample_id",
        "updated_at",
        "site_code",
        "analyte",
        "reading",
        "taken_on",
    )


def _create_samples_table(spark: SparkSession, data_dir: str) -> KeyedTable:
    """Return the ``labs.samples`` table, creating it from the published samples if it does not exist."""
    table = KeyedTable(
        Lake.of_session(spark), "labs.samples", key="sample_id", changed_at="updated_at"
    )
    if table.lake.receipt(table.name) is None:
        table.lake.publish(read_table(spark, data_dir, "published_samples"), table.name)
    return table


def holding_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged samples into the published samples and return the table with each row's merge action.

    Staged rows with a null key or change timestamp are written to ``quarantine.labs_samples``.
    """
    table = _create_samples_table(spark, data_dir)
    staged_df = read_table(spark, data_dir, "staged_samples")
    table.lake.replace(table.rejected(staged_df), "quarantine.labs_samples")
    existing_keys_df = read_table(spark, data_dir, "published_samples").selectExpr(
        "sample_id", "true AS was_known"
    )
    action_expr = "CASE WHEN row_id IS NULL THEN 'kept' WHEN was_known THEN 'updated' ELSE 'inserted' END AS action"
    merged_df = table.merge(staged_df).join(existing_keys_df, "sample_id", "left")
    return merged_df.selectExpr(
        "sample_id", "updated_at", *_SAMPLE_VALUES, action_expr, "row_id"
    )


def stream_holding_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged samples as a stream, in two batches with a restart between them, and return the table."""
    table = _create_samples_table(spark, data_dir)
    staged_df = read_table(spark, data_dir, "staged_samples")
    consumer = StreamingUpsert(table, staged_df.schema)
    queue = FolderQueue(spark, consumer.state_path("queue"), staged_df.schema)
    for _ in queue.replay(staged_df, F.col("row_id"), n_lots=2):
        consumer.run(queue.stream())
    return table.read()


def record_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each version of each sample with its validity period (SCD Type 2) to ``labs.samples_history``."""
    staged_df = read_table(spark, data_dir, "staged_samples")
    periods_df = merges.build_validity_periods(
        staged_df.select(
            "sample_id", "updated_at", "row_id", "version_no", *_SAMPLE_VALUES
        ),
        key="sample_id",
        changed_at="updated_at",
        tie_break="row_id",
        tracked=_SAMPLE_VALUES,
    )
    history_df = periods_df.select(
        "sample_id", "valid_from", "valid_to", "version_no", *_SAMPLE_VALUES
    )
    return Lake.of_session(spark).replace(history_df, "labs.samples_history")
