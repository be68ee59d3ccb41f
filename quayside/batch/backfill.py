"""Backfill an entire landing bucket, loading all deliveries of each feed into one typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quayside.functions import csv_text, names
from quayside.operators import feeds
from quayside.operators.blocks import join_files
from quayside.operators.csv_files import (
    DIALECT_COLUMNS,
    find_conversion_failures,
    read_headers,
    split_lines,
)
from quayside.operators.inference import infer_schemas, explode_schema_columns
from quayside.operators.joins import lookup_join
from quayside.operators.parts import stored_in_parts
from quayside.operators.pinning import MaterializedFrame, create_literal_df, pin
from quayside.sinks.lake import Lake, TableExistsError, get_non_retryable_reason
from quayside.sinks.per_table import for_each_table
from quayside.sources.store import ObjectStore

# Sanitised names never start with an underscore, so this cannot collide with a feed column.
SOURCE_COLUMN = "_source_object_id"
JOB = "backfill"

# Sentinel table number for invalid files, which are not loaded into any table.
_INVALID_TABLE_NO = -1


def backfill(lake: Lake, store: ObjectStore) -> DataFrame:
    """Publish one table per feed, named after the feed, and return each table's ``name``, ``status`` and ``failure``.

    Columns are matched by lowercase name and cast to the narrowest type compatible with all of the feed's files.
    Each row records its source file in ``SOURCE_COLUMN``. The status is ``loaded``, ``exists`` (the table is left
    unchanged) or ``failed``. The outcomes and the rejected files, with their rejection reasons, are also appended
    as Parquet to the job's ``outcomes`` and ``unsound-files`` state paths.
    """
    store = lake.private_copy(store)
    deliveries = feeds.Deliveries.of(store)
    schemas = infer_schemas(deliveries.records, read_headers(deliveries.records)).drop(
        "header_line"
    )
    valid_files = schemas.join(deliveries.files.join_side, "object_id")
    valid_files = pin(
        valid_files.withColumn(
            "column_names", names.lowercase_names(F.col("column_names"))
        )
    )

    invalid_files = pin(
        deliveries.files.rows.join(
            valid_files.select("object_id").join_side, "object_id", "anti"
        )
    )

    merged_columns = feeds.merge_schemas(
        explode_schema_columns(valid_files.rows, "feed")
    )
    sorted_columns = F.sort_array(
        F.collect_list(F.struct("column_name", "column_type"))
    )
    tables = merged_columns.groupBy("feed").agg(sorted_columns.alias("columns"))
    tables = pin(tables.withColumn("table_no", F.monotonically_increasing_id()))

    # Each table is written by a separate job. Partition the lines by table first so each job reads only its own feed.
    routed = join_files(
        deliveries.records, _build_file_routing(valid_files, invalid_files, tables)
    ).where("line <> ''")
    table_nos = [
        _INVALID_TABLE_NO,
        *(table_no for (table_no,) in tables.rows.select("table_no").collect()),
    ]
    results = []
    with stored_in_parts(routed, "table_no", table_nos) as read_partition:
        failures = find_conversion_failures(
            invalid_files.rows,
            read_partition(_INVALID_TABLE_NO).select("object_id", "record_no", "line"),
        )
        failures.write.mode("append").parquet(lake.state_path(JOB, "unsound-files"))

        def load_table(table: Row) -> None:
            results.append(
                {"name": table.feed}
                | _publish(lake, read_partition(table.table_no), table)
            )

        for_each_table(tables.rows, load_table)
    outcomes = create_literal_df(
        lake.spark, results, "name STRING, status STRING, failure STRING"
    )
    outcomes.write.mode("append").parquet(lake.state_path(JOB, "outcomes"))
    return outcomes


def _build_file_routing(
    valid_files: MaterializedFrame,
    invalid_files: MaterializedFrame,
    tables: MaterializedFrame,
) -> DataFrame:
    """Map each file to its ``table_no``, adding the dialect and source column indexes (``places``) for valid files."""
    # Resolve column names once per file rather than once per record.
    indexes = F.transform(
        "columns.column_name",
        lambda name: F.array_position("column_names", name).cast("int") - 1,
    )
    valid_df = lookup_join(valid_files.rows, tables, "feed").select(
        "table_no", *DIALECT_COLUMNS, indexes.alias("places")
    )
    invalid_df = (
        invalid_files.rows.select("object_id")
        .distinct()
        .withColumn("table_no", F.lit(_INVALID_TABLE_NO))
    )
    return valid_df.unionByName(invalid_df, allowMissingColumns=True)


def _publish(lake: Lake, lines: DataFrame, table: Row) -> dict[str, str]:
    parsed_df = split_lines(lines.where("record_no > header_no"))
    typed_columns = (
        csv_text.unquote(F.get("tokens", F.col("places")[index]))
        .cast(sql_type)
        .alias(name)
        for index, (name, sql_type) in enumerate(table.columns)
    )
    try:
        lake.publish(
            parsed_df.select(*typed_columns, F.col("object_id").alias(SOURCE_COLUMN)),
            table.feed,
            any_ending=True,
        )
    except TableExistsError:
        return {"status": "exists"}
    except Exception as error:
        if (reason := get_non_retryable_reason(error)) is None:
            raise
        return {"status": "failed", "failure": reason}
    return {"status": "loaded"}
