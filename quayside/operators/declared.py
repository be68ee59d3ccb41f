"""Operators for reading CSV records with a declared schema instead of an inferred one."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import csv_text, spelling
from quayside.functions.evaluation import add_columns_without_pushdown
from quayside.operators.csv_files import build_declared_headers, split_records
from quayside.operators.pinning import MaterializedFrame

# Parses a string column into a typed value, returning null if the string does not match the format.
ValueFormat = Callable[[Column], Column]
# Ordered mapping from column name to either the name of an inferable type or a custom parser.
Schema = Mapping[str, str | ValueFormat]


class TypeMismatchError(Exception):
    """Raised in strict mode when a value does not match its declared type."""


@dataclass(frozen=True)
class CsvFormat:
    """Explicit CSV format for a feed whose files would be inferred incorrectly."""

    schema: Schema
    delimiter: str = ","
    null_marker: str | None = None


def validate_column_names(columns: Sequence[str]) -> None:
    """Raise ValueError unless the column names are already sanitised and unique, ignoring case."""
    for name in columns:
        if not re.fullmatch(r"[A-Za-z0-9]+(?:_[A-Za-z0-9]+)*", name):
            raise ValueError(f"Not a valid column name: {name!r}")
    if len({name.lower() for name in columns}) < len(columns):
        raise ValueError(f"Column names must differ in more than case: {list(columns)}")


def bind_by_position(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map ``tokens`` to string columns by position. Missing tokens become null and extra ones are ignored."""
    validate_column_names(columns)
    return rows.withColumns(
        {
            name: csv_text.unquote(F.get("tokens", index))
            for index, name in enumerate(columns)
        }
    )


def bind_by_name(
    records: DataFrame,
    files: DataFrame,
    columns: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Read the records of ``files`` as string ``columns``, matched against each file's lowercase ``column_names``.

    Names are resolved once per file. Columns missing from a file are null.
    """
    validate_column_names(columns)
    indexes = ", ".join(
        f"int(array_position(column_names, '{name.lower()}')) - 1" for name in columns
    )
    rows = split_records(
        records,
        files.selectExpr("*", f"array({indexes}) AS _indexes"),
        carry=["_indexes", *carry],
    )
    tokens = (
        F.expr(f"get(tokens, _indexes[{index}])") for index in range(len(columns))
    )
    value_columns = (
        csv_text.unquote(token).alias(name) for token, name in zip(tokens, columns)
    )
    return rows.select("object_id", "record_no", *carry, *value_columns)


def read_as_strings(
    records: DataFrame, columns: Sequence[str], delimiter: str = ","
) -> DataFrame:
    """Read files into one table of string columns, skipping each file's header and any unparseable lines."""
    rows = split_records(
        records, build_declared_headers(records, delimiter, len(columns))
    ).where("tokens IS NOT NULL")
    return bind_by_position(rows, columns).select("object_id", "record_no", *columns)


def cast_strictly(rows: DataFrame, schema: Schema) -> DataFrame:
    """Cast string columns to their declared types.

    A value that fails the cast becomes null and its column is listed in ``failed_columns``. For rows with a
    failure, the ``raw`` struct preserves all the original string values.
    """

    def cast_column(name: str, type_spec: str | ValueFormat) -> Column:
        parser = (
            partial(spelling.cast_if_fits, sql_type=type_spec)
            if isinstance(type_spec, str)
            else type_spec
        )
        return parser(F.col(name)).alias(name)

    typed = add_columns_without_pushdown(
        rows,
        _typed=F.struct(*(cast_column(name, spec) for name, spec in schema.items())),
    )
    failures = ", ".join(
        f"IF(`{name}` IS NOT NULL AND _typed.`{name}` IS NULL, '{name}', NULL)"
        for name in schema
    )
    return typed.withColumn(
        "_failed", F.expr(f"concat_ws(',', {failures})")
    ).selectExpr(
        *(name for name in rows.columns if name not in schema),
        "_typed.*",
        "IF(_failed = '', array(), split(_failed, ',')) AS failed_columns",
        f"IF(_failed = '', NULL, struct(`{'`, `'.join(schema)}`)) AS raw",
    )


def raise_on_type_mismatch(cast_rows: DataFrame) -> None:
    """Enforce strict mode by raising TypeMismatchError if any row from :func:`cast_strictly` has a failed cast."""
    failed_row = (
        cast_rows.where("size(failed_columns) > 0")
        .select("failed_columns", "raw")
        .first()
    )
    if failed_row:
        column = failed_row.failed_columns[0]
        raise TypeMismatchError(
            f"The value {failed_row.raw[column]!r} does not fit the type of column {column}"
        )


def read_formatted(records: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Parse every data record with ``csv_format`` and assign it a ``status``.

    The status is ``bad_record`` if the line does not split into the declared columns, ``bad_value`` if a value
    does not match its format, and ``good`` otherwise. Good records have typed values; the rest keep the raw ``line``.
    """
    columns = list(csv_format.schema)
    rows = split_records(
        records, build_declared_headers(records, csv_format.delimiter, len(columns))
    )
    string_rows = bind_by_position(rows, columns)
    if csv_format.null_marker is not None:
        string_rows = string_rows.withColumns(
            {name: F.nullif(name, F.lit(csv_format.null_marker)) for name in columns}
        )
    status = """CASE WHEN status <> 'good' THEN 'bad_record'
                     WHEN size(failed_columns) > 0 THEN 'bad_value'
                     ELSE 'good' END"""
    return (
        cast_strictly(string_rows, csv_format.schema)
        .withColumn("status", F.expr(status))
        .selectExpr(
            "object_id",
            "record_no",
            "status",
            *(
                f"CASE WHEN status = 'good' THEN `{name}` END AS `{name}`"
                for name in columns
            ),
            "CASE WHEN status <> 'good' THEN line END AS line",
        )
    )


def read_positional(
    records: DataFrame, headers: MaterializedFrame, schema: Schema
) -> DataFrame:
    """Split every data record using its file's dialect and cast the fields to ``schema`` by position.

    ``reason`` is null for valid records. Invalid records keep their raw ``line``, and ``reason`` is the record's
    status, ``wrong_column_count`` if the file's column count differs from the schema's, or ``bad_value``.
    """
    rows = cast_strictly(
        bind_by_position(split_records(records, headers), list(schema)), schema
    )
    reason = f"""CASE WHEN status <> 'good' THEN status
                      WHEN n_columns <> {len(schema)} THEN 'wrong_column_count'
                      WHEN size(failed_columns) > 0 THEN 'bad_value' END"""
    line = F.when(F.isnotnull("reason"), F.col("line")).alias("line")
    return rows.withColumn("reason", F.expr(reason)).select(
        "object_id", "record_no", *schema, "reason", line
    )
