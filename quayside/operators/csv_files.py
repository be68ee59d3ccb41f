"""Operators for parsing and validating the headers and fields of many CSV files at once.

Input records are rows of ``object_id``, ``record_no`` and ``line``. Per-file metadata is computed with
map-side partial aggregation and joined back with ``join_files``, so no step collects all the records of a
file in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import csv_text, names
from quayside.functions.evaluation import add_columns_without_pushdown
from quayside.operators.blocks import join_files
from quayside.operators.joins import full_outer_join_all
from quayside.operators.pinning import MaterializedFrame, pin

# Per-file metadata required to split records into fields.
DIALECT_COLUMNS = ["object_id", "header_no", "delimiter", "n_columns"]


# Cache these expressions: building them takes longer than running a small batch.
@cache
def _line_delimiter() -> Column:
    return csv_text.detect_delimiter(F.col("line"))


@cache
def _line_tokens() -> Column:
    return csv_text.tokens(F.col("line"), F.col("delimiter"))


@cache
def line_values() -> Column:
    """Return the field values of the ``line`` column, split on the ``delimiter`` column."""
    return csv_text.values(_line_tokens())


def read_headers(records: DataFrame) -> MaterializedFrame:
    """Parse the first non-empty line of each file as its header, returning one row per file that has one.

    The result contains the ``DIALECT_COLUMNS``, the raw ``header_line``, the parsed ``header`` fields, the
    data record count ``n_records``, and ``n_bytes``. If the header cannot be parsed, ``header`` and
    ``n_columns`` are null.
    """
    return pin(read_headers_with_aggregates(records))


def read_headers_with_aggregates(records: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the rows of :func:`read_headers` with extra ``aggregates`` over each file's non-empty lines."""
    first_lines = (
        records.where("line <> ''")
        .groupBy("object_id")
        .agg(
            F.expr("min(record_no) AS header_no"),
            F.expr("min_by(line, record_no) AS header_line"),
            F.expr("count(1) - 1 AS n_records"),
            F.expr("sum(octet_length(line) + 1) AS n_bytes"),
            *aggregates,
        )
    )
    return (
        first_lines.withColumn("line", csv_text.strip_bom("header_line"))
        .withColumn("delimiter", _line_delimiter())
        .withColumn("header", line_values())
        .withColumn("n_columns", F.array_size("header"))
        .drop("line")
    )


def first_record_numbers(records: DataFrame) -> DataFrame:
    """Return each file's ``header_no``, for jobs that skip the header without parsing it."""
    return (
        records.where("line <> ''")
        .groupBy("object_id")
        .agg(F.min("record_no").alias("header_no"))
    )


def build_declared_headers(
    records: DataFrame, delimiter: str, n_columns: int
) -> DataFrame:
    """Build the ``DIALECT_COLUMNS`` from a declared format, ignoring the content of each file's header."""
    return first_record_numbers(records).withColumns(
        {"delimiter": F.lit(delimiter), "n_columns": F.lit(n_columns)}
    )


def get_data_lines(
    records: DataFrame, files: DataFrame | MaterializedFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the data records of ``files``, joined with their file's ``DIALECT_COLUMNS`` and ``carry`` columns."""
    lines = join_files(records, files.select(*DIALECT_COLUMNS, *carry))
    return lines.where("record_no > header_no AND line <> ''")


def split_records(
    records: DataFrame, files: DataFrame | MaterializedFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Tokenize the rows of :func:`get_data_lines`, adding ``tokens`` and ``status`` columns.

    The status is the first of ``bad_header``, ``bad_quotes``, ``too_few`` and ``too_many`` that applies,
    otherwise ``good``. ``tokens`` is null for ``bad_header`` and ``bad_quotes``.
    """
    return split_lines(get_data_lines(records, files, carry))


def split_lines(lines: DataFrame) -> DataFrame:
    """Add ``tokens`` and ``status`` (see :func:`split_records`) to any subset of :func:`get_data_lines` rows."""
    tokens = F.when(F.isnotnull("n_columns"), _line_tokens())
    return add_columns_without_pushdown(lines, tokens=tokens).selectExpr(
        "*",
        """CASE WHEN n_columns IS NULL THEN 'bad_header'
                WHEN tokens IS NULL THEN 'bad_quotes'
                WHEN size(tokens) < n_columns THEN 'too_few'
                WHEN size(tokens) > n_columns THEN 'too_many'
                ELSE 'good' END AS status""",
    )


def cells(rows: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode split records into one row per field, with ``keep_columns``, a 1-based ``column_no`` and ``value``."""
    return rows.select(*keep_columns, F.posexplode("tokens")).select(
        *keep_columns,
        (F.col("pos") + 1).alias("column_no"),
        csv_text.unquote(F.col("col")).alias("value"),
    )


def _find_bad_records(records: DataFrame, headers: MaterializedFrame) -> DataFrame:
    return split_records(records, headers).where("status <> 'good'")


def with_validity(
    records: DataFrame, headers: MaterializedFrame, *extra_dfs: DataFrame
) -> DataFrame:
    """Join ``headers`` with any per-file ``extra_dfs`` and add the ``is_sound`` validity flag.

    A file is valid if it has a parseable header and no malformed records.
    """
    bad_record_flags = _find_bad_records(records, headers).selectExpr(
        "object_id", "true AS _is_broken"
    )
    files = full_outer_join_all("object_id", headers.rows, bad_record_flags, *extra_dfs)
    return files.selectExpr(
        "* EXCEPT (_is_broken)", "header IS NOT NULL AND _is_broken IS NULL AS is_sound"
    )


def filter_valid_files(records: DataFrame, headers: MaterializedFrame) -> DataFrame:
    """Filter ``headers`` to the files that have a parseable header and no malformed records."""
    return with_validity(records, headers).where("is_sound").drop("is_sound")


def find_conversion_failures(objects: DataFrame, records: DataFrame) -> DataFrame:
    """Return the invalid ``objects`` with their failure ``reason``, first bad record and bad record count."""
    headers = read_headers(records)
    record_errors = (
        _find_bad_records(records, headers)
        .groupBy("object_id")
        .agg(
            F.expr("min_by(struct(status, record_no, line), record_no) AS fault"),
            F.expr("count(1) AS n_bad"),
        )
    )
    first_error = """CASE WHEN header_no IS NULL THEN named_struct('status', 'empty', 'record_no', NULL, 'line', NULL)
                          WHEN header IS NULL
                              THEN named_struct('status', 'bad_header', 'record_no', header_no, 'line', header_line)
                          ELSE fault END"""
    return (
        objects.join(headers.rows, "object_id", "left")
        .join(record_errors, "object_id", "left")
        .withColumn("fault", F.expr(first_error))
        .where("fault IS NOT NULL")
        .selectExpr(
            *objects.columns,
            "fault.status AS reason",
            "fault.record_no AS first_bad_no",
            "fault.line AS first_bad_line",
            "coalesce(n_records, 0) AS n_records",
            "coalesce(n_bad, 0) AS n_bad",
        )
    )


def explode_header_fields(headers: DataFrame) -> DataFrame:
    """Return one row per header field, with its name under both sanitising rules and its final ``column_name``."""
    fields = headers.select(
        "object_id", "header", names.column_names("header").alias("names")
    ).selectExpr("object_id", "posexplode(arrays_zip(header, names))")
    header = F.coalesce("col.header", F.lit(""))
    return fields.select(
        "object_id",
        (F.col("pos") + 1).alias("column_no"),
        header.alias("header"),
        names.sanitise(header).alias("collapsed"),
        names.sanitise_per_character(header).alias("per_character"),
        (names.sanitise(header) == header).alias("is_valid"),
        F.col("col.names").alias("column_name"),
    )


def infer_delimiters(records: DataFrame) -> DataFrame:
    """Infer each file's delimiter and column count by a vote over its lines, so a title line cannot skew them."""
    # Pre-aggregate on all four delimiter counts together, which reduces each file to a few rows.
    shape_counts = (
        add_columns_without_pushdown(
            records.where("line <> ''"), bare=csv_text.outside_quotes(F.col("line"))
        )
        .groupBy("object_id", csv_text.delimiter_counts("bare").alias("counts"))
        .count()
    )
    votes = (
        shape_counts.selectExpr(
            "object_id", "count", "posexplode(counts) AS (candidate, n_delimiters)"
        )
        .groupBy("object_id", "candidate", "n_delimiters")
        .agg(F.sum("count").alias("n_agreeing"))
    )
    best_candidates = votes.groupBy("object_id").agg(
        F.expr(
            "max(struct(n_delimiters > 0, n_agreeing, n_delimiters, -candidate AS rank)) AS best"
        ),
        F.expr("sum(n_agreeing) FILTER (WHERE candidate = 0) AS n_lines"),
    )
    return best_candidates.select(
        "object_id",
        F.get(F.lit(list(csv_text.DELIMITERS)), -F.col("best.rank")).alias("delimiter"),
        (F.col("best.n_delimiters") + 1).alias("n_columns"),
        "best.n_agreeing",
        "n_lines",
    )
