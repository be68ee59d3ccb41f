"""Jobs that read landed CSV files: dialect detection, parsing, header sanitising, schema inference and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.batch.convert import compact, convert_objects, convert_records
from quayside.functions import csv_text, paths
from quayside.functions.evaluation import add_columns_without_pushdown
from quayside.operators import csv_files, declared, dialects, inference
from quayside.operators.feeds import Deliveries
from quayside.operators.multiline import assemble_data_records
from quayside.operators.pinning import checkpoint
from quayside.plans import feed_schemas
from quayside.sinks.lake import Lake
from quayside.sources.store import TableStore, landed, landed_csv
from quayside.sources.tables import read_table, stream_table
from quayside.streaming.folder_append import FolderAppendConsumer

_RECORD = ["object_id", "record_no"]


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableStore.open(spark, data_dir).all_records()


def csv_split_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every data record into fields using its file's dialect.

    Malformed records are also written to ``quarantine.csv_records`` with their raw text.
    """
    records = _records(spark, data_dir)
    rows = csv_files.split_records(records, csv_files.read_headers(records))
    malformed = rows.where("status <> 'good'").selectExpr(
        *_RECORD, "status AS reason", "line"
    )
    Lake.of_session(spark).replace(malformed, "quarantine.csv_records")
    return rows.select(*_RECORD, "status", csv_text.values("tokens").alias("fields"))


def csv_delimiter_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's most common delimiter and column count across all lines, and count the matching lines."""
    return csv_files.infer_delimiters(read_table(spark, data_dir, "csv_records"))


def header_sanitise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sanitised, unique SQL column name for every header field."""
    return csv_files.explode_header_fields(
        csv_files.read_headers(read_table(spark, data_dir, "csv_records")).rows
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of all valid files, preserving leading zeros and the precision of long numbers."""
    records = _records(spark, data_dir)
    columns = inference.explode_schema_columns(
        inference.infer_schemas(records, csv_files.read_headers(records)), "object_id"
    )
    return columns.select("object_id", "column_no", "header", "column_type", "n_values")


def csv_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value in the valid files, cast to its inferred type, as one long-format table across schemas."""
    records = _records(spark, data_dir)
    return inference.extract_typed_values(records, inference.infer_types(records))


def csv_sample_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types from each file's first 100 records, and report type mismatches in later records."""
    records = _records(spark, data_dir)
    return inference.check_sample_schemas(records, csv_files.read_headers(records))


def failed_conversion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``quarantine.csv_files``, which tells senders why a file cannot be converted and at which record."""
    store = TableStore.open(spark, data_dir)
    objects = landed_csv(store.listing()).select("object_id", "object_key")
    failures = csv_files.find_conversion_failures(objects, store.all_records())
    return Lake.of_session(spark).replace(failures, "quarantine.csv_files")


def _read_raw_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore.open(spark, data_dir)
    objects = landed(store.listing()).where(
        paths.parent("object_key") == feed_schemas.CALLS_FOLDER
    )
    return declared.read_as_strings(store.records(objects), list(feed_schemas.CALLS))


def csv_string_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mount the transport inbox as the all-string table ``raw.transport_calls``, without a copy, and read that.

    SQL finds it under ``Lake.view_name`` until it is unmounted.
    """
    lake = Lake.of_session(spark)
    lake.mount_rows("raw.transport_calls", _read_raw_calls(spark, data_dir))
    return lake.table("raw.transport_calls")


def cast_to_schema(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Cast the transport inbox to its declared schema, listing the columns that failed to cast in each row.

    Valid rows are published as ``transport.calls`` and invalid rows are written to ``quarantine.transport_calls``.
    If ``strict`` is set, any type mismatch fails the job before anything is written.
    """
    rows = checkpoint(
        declared.cast_strictly(_read_raw_calls(spark, data_dir), feed_schemas.CALLS)
    )
    if strict:
        declared.raise_on_type_mismatch(rows)
    lake = Lake.of_session(spark)
    is_valid = F.size("failed_columns") == 0
    lake.replace(
        rows.where(~is_valid).select(*_RECORD, "failed_columns", "raw.*"),
        "quarantine.transport_calls",
    )
    lake.replace(rows.where(is_valid).drop("failed_columns", "raw"), "transport.calls")
    return rows.drop("raw")


def csv_declared_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pharmacy feed, read with its semicolons, decimal commas, day-first dates, Y/N flags and null marker.

    Good records are published as ``pharmacy.dispensed`` and the others kept in ``quarantine.pharmacy_dispensed``.
    """
    deliveries = Deliveries.of(
        TableStore.open(spark, data_dir), feed_schemas.DISPENSED_FEED
    )
    rows = checkpoint(
        declared.read_formatted(deliveries.records, feed_schemas.DISPENSED)
    )
    lake = Lake.of_session(spark)
    is_valid = F.col("status") == "good"
    lake.replace(
        rows.where(~is_valid).select(*_RECORD, "status", "line"),
        "quarantine.pharmacy_dispensed",
    )
    lake.replace(
        rows.where(is_valid).drop("status", "line"), feed_schemas.DISPENSED_FEED
    )
    return rows.drop("line")


def csv_multiline_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble the free-text exports' multiline records from physical lines and split them into four fields."""
    columns = feed_schemas.NOTE_COLUMNS
    records = assemble_data_records(
        read_table(spark, data_dir, "export_lines"), "export_id", ",", len(columns)
    )
    status_expr = f"CASE WHEN NOT is_closed THEN 'unclosed' WHEN size(_tokens) = {len(columns)} THEN 'good' ELSE 'bad' END"
    rows = (
        add_columns_without_pushdown(
            records, _tokens=csv_text.tokens(F.col("line"), F.lit(","))
        )
        .withColumn("status", F.expr(status_expr))
        .withColumn("tokens", F.expr("IF(status = 'good', _tokens, NULL)"))
    )
    return declared.bind_by_position(rows, columns).select(
        "export_id", "first_line_no", "n_lines", "status", *columns
    )


def csv_full_dialect_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Auto-detect the dialect of every landed and partner file, convert it to typed Parquet, and report the dialect.

    ``column_types`` and ``n_rows`` are read back from the output, and are null for a file with ragged records.
    Skipped title lines are written to ``quarantine.<source>_titles``.
    """
    lake = Lake.of_session(spark)
    partner_records = read_table(spark, data_dir, "partner_records")
    return _build_dialect_report(lake, "landed", _records(spark, data_dir)).union(
        _build_dialect_report(lake, "partner", partner_records)
    )


def _build_dialect_report(lake: Lake, source: str, records: DataFrame) -> DataFrame:
    detected_dialects = dialects.guess_dialects(records)
    lake.replace(
        dialects.find_title_lines(records, detected_dialects),
        f"quarantine.{source}_titles",
    )
    converted = convert_records(
        lake,
        checkpoint(dialects.standardise(records, detected_dialects)),
        "loading/guessed",
    )
    return detected_dialects.rows.join(converted, "object_id", "left").select(
        F.lit(source).alias("source"),
        "object_id",
        "delimiter",
        "quote",
        "escape",
        "n_title_lines",
        "has_header",
        "n_columns",
        "column_formats",
        F.expr("IF(folder IS NULL, 'bad_csv', 'converted') AS status"),
        "column_types",
        "n_rows",
    )


def csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill by converting each CSV file in the landing bucket to typed Parquet, and summarise the output."""
    store = TableStore.open(spark, data_dir)
    converted = convert_objects(
        Lake.of_session(spark), store, landed(store.listing()), "loading/converted"
    )
    return converted.select("object_id", "status", "n_rows", "n_nulls", "column_types")


def folder_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the sensor feed's files into one typed table partitioned by day, and return daily statistics.

    Rejected records are written to ``quarantine.sensor_readings``.
    """
    records = Deliveries.of(
        TableStore.open(spark, data_dir), feed_schemas.READINGS_FEED
    ).records
    rows = checkpoint(
        declared.read_positional(
            records, csv_files.read_headers(records), feed_schemas.READINGS
        )
    )
    lake = Lake.of_session(spark)
    is_usable = F.isnull("reason")
    lake.replace(
        rows.where(~is_usable).select(*_RECORD, "reason", "line"),
        "quarantine.sensor_readings",
    )
    readings = (
        rows.where(is_usable)
        .drop("reason", "line")
        .withColumn("day", F.col("measured_at").cast("date"))
    )
    return (
        compact(lake, readings, feed_schemas.READINGS_FEED, partition="day")
        .groupBy("day")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("object_id").alias("n_source_files"),
            F.count_distinct("sensor_id").alias("n_sensors"),
            F.min("reading").alias("min_reading"),
            F.max("reading").alias("max_reading"),
            F.count_distinct("_metadata.file_name").alias("n_files"),
        )
    )


def stream_folder_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each new sensor feed file to one typed table, exactly once and all-or-nothing, and return the table."""
    store = TableStore.open(spark, data_dir)
    consumer = FolderAppendConsumer(
        Lake.of_session(spark), store, feed_schemas.READINGS_FEED, feed_schemas.READINGS
    )
    consumer.run(stream_table(spark, data_dir, "store_objects"))
    return consumer.table.read()
