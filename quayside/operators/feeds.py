"""Operators for feeds: recurring file deliveries from one sender that share a dataset and file stem."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions import names, paths, spelling
from quayside.operators.blocks import join_files
from quayside.operators.csv_files import (
    cells,
    first_record_numbers,
    read_headers,
    filter_valid_files,
    split_records,
)
from quayside.operators.inference import infer_schemas, explode_schema_columns
from quayside.operators.joins import lookup_join
from quayside.operators.ordering import OrderedRows
from quayside.operators.pinning import MaterializedFrame, checkpoint, pin
from quayside.operators.routing import DEFAULT_VERSION
from quayside.sources.store import ADDRESS_COLUMNS, ARRIVAL_ORDER, ObjectStore, landed


def feed_files(listing: DataFrame, feed: str | None = None) -> DataFrame:
    """Return landed CSV objects with valid names, with their ``feed`` and ``version``, optionally for one feed."""
    dataset = paths.first_segment("object_key")
    stem = paths.stem("object_key")
    is_valid = (
        paths.is_csv("object_key")
        & paths.has_valid_folders("object_key")
        & names.is_identifier(dataset)
        & names.is_identifier_prefix(stem)
    )
    files = (
        landed(listing)
        .where(is_valid)
        .select(
            *ARRIVAL_ORDER,
            *ADDRESS_COLUMNS,
            "etag",
            "size_bytes",
            F.lower(F.concat_ws(".", dataset, stem)).alias("feed"),
            F.coalesce(paths.folder("object_key", 2), F.lit(DEFAULT_VERSION)).alias(
                "version"
            ),
        )
    )
    return files if feed is None else files.where(F.col("feed") == feed)


def build_version_inventory(files: DataFrame) -> DataFrame:
    """Number each feed's files in arrival order and flag those with the same version as the latest file."""
    numbered_files = checkpoint(
        OrderedRows.of(
            files.select("feed", "version", *ARRIVAL_ORDER), ["feed"], ARRIVAL_ORDER
        )
        .with_row_number("file_no", total="n_files")
        .rows
    )
    versions = numbered_files.groupBy("feed", "version").agg(
        F.expr("count(1) AS n_version_files"),
        F.expr("bool_or(file_no = n_files) AS is_current"),
    )
    inventory = lookup_join(numbered_files, versions, ["feed", "version"])
    return inventory.select(
        "object_id", "feed", "version", "file_no", "n_version_files", "is_current"
    )


class Deliveries:
    """A set of feed files and their records."""

    def __init__(self, store: ObjectStore, files: DataFrame) -> None:
        self.files = pin(files)
        self.records = store.records(self.files)

    @classmethod
    def of(cls, store: ObjectStore, feed: str | None = None) -> Deliveries:
        """Load the store's deliveries for ``feed``, or for all feeds if it is None."""
        return cls(store, feed_files(store.listing(), feed))

    def sound(self) -> MaterializedFrame:
        """Return the valid files with their header metadata and lowercase ``column_names``."""
        valid_files = filter_valid_files(self.records, read_headers(self.records)).drop(
            "header_line"
        )
        column_names = names.lowercase_names(names.column_names("header"))
        return pin(
            valid_files.join(self.files.rows, "object_id").withColumn(
                "column_names", column_names
            )
        )

    def values(self, valid_files: MaterializedFrame) -> DataFrame:
        """Return ``feed``, ``column_name`` and ``value`` for every cell of the valid files from :meth:`sound`."""
        rows = split_records(self.records, valid_files, carry=["feed", "column_names"])
        column_name = F.element_at("column_names", F.col("column_no")).alias(
            "column_name"
        )
        return cells(rows, "feed", "column_names").select("feed", column_name, "value")

    def columns(self) -> DataFrame:
        """Return one row per inferred column of each valid file, with its lowercase name, feed and arrival time."""
        schemas = infer_schemas(self.records, read_headers(self.records)).join(
            self.files.rows, "object_id"
        )
        columns = explode_schema_columns(schemas, "feed", *ARRIVAL_ORDER).drop("header")
        return checkpoint(columns.withColumn("column_name", F.lower("column_name")))


def merge_schemas(columns: DataFrame) -> DataFrame:
    """Merge the output of :meth:`Deliveries.columns` into one schema per feed, compatible with all its files."""
    merged_columns = columns.groupBy("feed", "column_name").agg(
        F.expr("bit_and(mask) AS mask"),
        F.expr("count(1) AS n_files"),
        F.expr(
            "sort_array(collect_set(column_type) FILTER (WHERE n_values > 0)) AS file_types"
        ),
    )
    file_counts = (
        columns.where("column_no = 1")
        .groupBy("feed")
        .agg(F.expr("count(1) AS n_feed_files"))
    )
    return lookup_join(merged_columns, file_counts, "feed").select(
        "feed",
        "column_name",
        spelling.narrowest_type(F.col("mask")).alias("column_type"),
        "n_files",
        F.expr("n_files < n_feed_files AS is_optional"),
        "file_types",
    )


def detect_schema_changes(columns: DataFrame) -> DataFrame:
    """Return the column changes between each file and its feed's previous file, given :meth:`Deliveries.columns`."""
    files = columns.where("column_no = 1").select("feed", *ARRIVAL_ORDER)
    # Explode each pair of consecutive files into one row per file, so a single aggregation can compare their columns.
    pair_sides = (
        OrderedRows.of(files, ["feed"], ARRIVAL_ORDER)
        .with_previous(F.col("object_id"), "previous_id")
        .rows.where("previous_id IS NOT NULL")
        .selectExpr(
            "feed",
            "object_id",
            "previous_id",
            "explode(array(object_id, previous_id)) AS side_id",
        )
    )
    column_metadata = columns.selectExpr(
        "object_id AS side_id",
        "column_name",
        "struct(column_no, column_type, n_values) AS col",
    )
    change = """CASE WHEN old IS NULL THEN 'added'
                     WHEN new IS NULL THEN 'dropped'
                     WHEN old.column_type <> new.column_type AND old.n_values > 0 AND new.n_values > 0 THEN 'retyped'
                     WHEN old.column_no <> new.column_no THEN 'moved' END AS change"""
    return (
        pair_sides.join(column_metadata, "side_id")
        .groupBy("feed", "object_id", "previous_id", "column_name")
        .agg(
            F.expr("max(col) FILTER (WHERE side_id = previous_id) AS old"),
            F.expr("max(col) FILTER (WHERE side_id = object_id) AS new"),
        )
        .selectExpr(
            "* EXCEPT (old, new)",
            change,
            "old.column_no AS old_no",
            "old.column_type AS old_type",
            "new.column_no AS new_no",
            "new.column_type AS new_type",
        )
        .where("change IS NOT NULL")
    )


def diff_versions(deliveries: Deliveries) -> DataFrame:
    """Count the records kept, added and removed in each feed version relative to the previous version."""
    files = deliveries.files.rows
    records = deliveries.records
    first_files = files.groupBy("feed", "version").agg(
        F.min(F.struct(*ARRIVAL_ORDER)).alias("first")
    )
    # Key each version by its first file's ID, which is cheaper to shuffle with every line than feed and version names.
    version_id = F.col("object_id")
    versions = pin(
        OrderedRows.of(
            first_files.select("feed", "version", "first.*"), ["feed"], ARRIVAL_ORDER
        )
        .with_previous(F.col("version"), "previous_version")
        .with_next(version_id, "next_id")
        .rows.select(
            "feed",
            "version",
            "previous_version",
            version_id.alias("version_id"),
            "next_id",
        )
    )
    versioned_files = lookup_join(
        files.join(first_record_numbers(records), "object_id"),
        versions,
        ["feed", "version"],
    )
    # Emit each line as new for its own version and old for the next, so a single shuffle compares all versions.
    counts = (
        join_files(
            records,
            versioned_files.select("object_id", "header_no", "version_id", "next_id"),
        )
        .where("record_no > header_no AND line <> ''")
        .selectExpr(
            "line",
            "stack(2, version_id, 1, 0, next_id, 0, 1) AS (version_id, is_new, is_old)",
        )
        .where("version_id IS NOT NULL")
        .groupBy("version_id", "line")
        .agg(F.expr("sum(is_new) AS n_new"), F.expr("sum(is_old) AS n_old"))
        .groupBy("version_id")
        .agg(
            F.expr("sum(n_new) AS n_rows"),
            F.expr("sum(n_old) AS n_before"),
            F.expr("sum(least(n_new, n_old)) AS n_kept"),
        )
    )
    return (
        versions.rows.where("previous_version IS NOT NULL")
        .join(counts, "version_id", "left")
        .fillna(0, ["n_rows", "n_before", "n_kept"])
        .selectExpr(
            "feed",
            "version",
            "previous_version",
            "n_rows",
            "n_kept",
            "n_rows - n_kept AS n_added",
            "n_before - n_kept AS n_removed",
        )
    )
