"""Reassemble CSV records whose quoted fields span multiple lines, without reading a whole file in one task.

Spark's ``multiLine`` option makes files unsplittable. However, only a line with an odd number of quotes can open
or close a multiline span, so a running count of those lines identifies the record that each line belongs to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import csv_text
from quayside.operators.joins import lookup_join
from quayside.operators.ordering import OrderedRows


def _quote_parity() -> Column:
    """Return 1 if ``line`` has an odd number of quotes, and so opens or closes a multiline span, else 0."""
    return F.when(
        F.col("line").contains('"'), csv_text.count_occurrences("line", F.lit('"')) % 2
    ).otherwise(0)


def _with_span_no(lines: OrderedRows) -> DataFrame:
    """Flag whether each line starts or ends inside quotes, and add a ``span_no`` for lines that do either."""
    return lines.with_running_sum(F.col("flips"), "n_flips").rows.selectExpr(
        "*",
        "(n_flips - flips) % 2 = 1 AS starts_inside",
        "n_flips % 2 = 1 AS ends_inside",
        "IF(flips = 1 OR n_flips % 2 = 1, (n_flips - flips) DIV 2, NULL) AS span_no",
    )


def _find_malformed_spans(
    lines: OrderedRows, delimiter: str, n_columns: int
) -> DataFrame:
    """Return the spans that are unterminated, have a quote in mid-field, or have the wrong number of fields.

    A line without quotes lies entirely inside one field of its span, so only lines with quotes are checked.
    """
    balanced_line = F.expr(
        """concat(IF(starts_inside, '"', ''), line, IF(ends_inside, '"', ''))"""
    )
    is_valid = F.expr(
        f"count(n_fields) = count(1) AND sum(n_fields - 1) + 1 = {n_columns:d} AS is_good"
    )
    return (
        _with_span_no(lines.where(F.col("line").contains('"')))
        .where("span_no IS NOT NULL")
        .withColumn(
            "n_fields", F.array_size(csv_text.tokens(balanced_line, F.lit(delimiter)))
        )
        .groupBy(*lines.keys, "span_no")
        .agg((F.sum("flips") == 2).alias("is_closed"), is_valid)
        .where("NOT (is_closed AND is_good)")
        .drop("is_good")
    )


def assemble_records(
    lines: DataFrame, file_keys: list[str], delimiter: str, n_columns: int
) -> DataFrame:
    """Concatenate physical lines, given as ``line_no`` and ``line`` per file, into records.

    Returns the file's keys with ``first_line_no``, ``n_lines``, ``is_closed`` and the record as ``line``.
    One unmatched quote can turn most of a file into a single record, so malformed records are detected first and
    represented by their first line, which also fails to parse. Only valid records are collected into one task.
    """
    ordered = OrderedRows.of(
        lines.withColumn("flips", _quote_parity()), file_keys, ["line_no"]
    )
    span_lines = _with_span_no(ordered)
    span_keys = [*file_keys, "span_no"]
    single_line_records = span_lines.where("span_no IS NULL").selectExpr(
        *file_keys,
        "line_no AS first_line_no",
        "1L AS n_lines",
        "true AS is_closed",
        "line",
    )
    collect_lines_sql = "collect_list(struct(line_no, line)) FILTER (WHERE is_closed IS NULL OR NOT starts_inside)"
    multiline_records = (
        lookup_join(
            span_lines.where("span_no IS NOT NULL"),
            _find_malformed_spans(ordered, delimiter, n_columns),
            span_keys,
            "left",
        )
        .groupBy(*span_keys)
        .agg(
            F.expr("min(line_no) AS first_line_no"),
            F.expr("count(1) AS n_lines"),
            F.expr("bool_and(is_closed IS NOT FALSE) AS is_closed"),
            F.expr(
                f"array_join(sort_array({collect_lines_sql}).line, chr(10)) AS line"
            ),
        )
    )
    return single_line_records.unionByName(multiline_records.drop("span_no"))


def assemble_data_records(
    lines: DataFrame, file_key: str, delimiter: str, n_columns: int
) -> DataFrame:
    """Return the assembled records, excluding empty records and each file's header."""
    headers = (
        lines.where("line <> ''")
        .groupBy(file_key)
        .agg(F.min("line_no").alias("_header_no"))
    )
    records = lookup_join(
        assemble_records(lines, [file_key], delimiter, n_columns), headers, file_key
    )
    return records.where("first_line_no > _header_no AND line <> ''").drop("_header_no")
