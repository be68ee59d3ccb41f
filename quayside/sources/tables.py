"""Input tables for the built-in jobs, stored as ``<data_dir>/<name>.parquet`` files or directories."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

# Explicit schemas allow streaming reads and avoid a Spark job for schema inference.
SCHEMAS = {
    "notifications": "message_id BIGINT, received_at TIMESTAMP_NTZ, body STRING",
    "store_objects": (
        "object_id BIGINT, bucket_name STRING, object_key STRING, etag STRING, size_bytes BIGINT, "
        "last_modified TIMESTAMP_NTZ, content_type STRING, tags ARRAY<STRUCT<tag_key: STRING, tag_value: STRING>>"
    ),
    "csv_records": "object_id BIGINT, record_no BIGINT, line STRING",
    "partner_records": "object_id BIGINT, record_no BIGINT, line STRING",
    "export_lines": "export_id BIGINT, line_no BIGINT, line STRING",
    "etag_register": "etag STRING",
    "ingest_requests": "request_id BIGINT, dag_id STRING, run_id STRING, task_id STRING, try_number INT, conf STRING",
    "parquet_footers": "object_id BIGINT, column_no INT, field_name STRING, physical_type STRING, logical_type STRING",
    "staged_samples": (
        "row_id BIGINT, version_no INT, sample_id BIGINT, updated_at TIMESTAMP_NTZ, site_code STRING, "
        "analyte STRING, reading DOUBLE, fee DECIMAL(10,2), urgency TINYINT, rack SMALLINT, volume_ml FLOAT, "
        "fasting BOOLEAN, taken_on DATE, arrived_at TIMESTAMP_LTZ, flags ARRAY<STRING>, "
        "device STRUCT<model: STRING, slot: INT>"
    ),
    "published_samples": (
        "sample_id BIGINT, updated_at TIMESTAMP_NTZ, site_code STRING, analyte STRING, reading DOUBLE, "
        "fee DECIMAL(10,2)"
    ),
    "column_rules": (
        "rule_id BIGINT, feed STRING, field_name STRING, kind STRING, low DOUBLE, high DOUBLE, allowed ARRAY<STRING>"
    ),
    "column_labels": "object_id BIGINT, column_no INT, meaning STRING, fold STRING",
}


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(table_path(data_dir, name))
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table in place as a stream. All files available at a trigger form one micro-batch."""
    # The file source rejects a plain path to a single file, but accepts a glob that matches only that file.
    pattern = (
        escape_glob(table_path(data_dir, name)).removesuffix("parquet") + "{parquet}"
    )
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("recursiveFileLookup", True)
        .parquet(pattern)
    )
