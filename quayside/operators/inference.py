"""Infer the column types of many CSV files in a single pass over their records."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions import csv_text, names, spelling
from quayside.operators.blocks import join_files
from quayside.operators.csv_files import (
    cells,
    get_data_lines,
    read_headers_with_aggregates,
    line_values,
    split_lines,
    split_records,
)
from quayside.operators.pinning import MaterializedFrame, checkpoint, pin

SAMPLE_RECORDS = 100

# Compiling a regex is only worthwhile for long files, and matching it uses stack space for every column.
_MIN_PATTERN_RECORDS = 1000
_MAX_PATTERN_COLUMNS = 256
# Regexes for fields that cannot change a column's inferred type, indexed by the position of the narrowest
# type bit in its mask. An empty field never changes the type.
_HARMLESS_FIELDS = [
    *(f"{pattern}|" for pattern in spelling.STRICT_TYPE_PATTERNS.values()),
    csv_text.FIELD_PATTERN,
]

_VALUE_COLUMNS = {
    "boolean": "v_boolean",
    "bigint": "v_bigint",
    "double": "v_double",
    "date": "v_date",
    "timestamp_ntz": "v_timestamp",
    "string": "v_string",
}


def compute_column_statistics(
    rows: DataFrame, headers: MaterializedFrame, **statistics: Column
) -> DataFrame:
    """Return the ``headers`` of valid files with ``columns``, an array of one ``statistics`` struct per column.

    The statistics are aggregates over the tokenised ``rows`` and each cell's ``value`` and type ``mask``.
    ``columns`` is null for a header-only file. Validation needs no extra pass: a malformed record
    yields one cell with a null position, which flags its file as invalid.
    """
    exploded_cells = rows.selectExpr(
        "*", "posexplode_outer(CASE WHEN status = 'good' THEN tokens END)"
    )
    column_stats = (
        exploded_cells.withColumn("value", csv_text.unquote(F.col("col")))
        .withColumn("mask", spelling.infer_type_mask("value"))
        .groupBy("object_id", "pos")
        .agg(*(statistic.alias(name) for name, statistic in statistics.items()))
    )
    # Union the headers in so that they share the per-file aggregation's shuffle and need no separate join.
    header_structs = headers.rows.selectExpr("object_id", "struct(*) AS file")
    files = (
        column_stats.unionByName(header_structs, allowMissingColumns=True)
        .groupBy("object_id")
        .agg(
            F.expr("any_value(file, true) AS file"),
            F.expr("bool_or(file IS NULL AND pos IS NULL) AS is_broken"),
            F.expr(
                f"sort_array(collect_list(struct(pos, {', '.join(statistics)})) FILTER (WHERE pos >= 0)) AS columns"
            ),
        )
    )
    valid_files = files.where("file.header IS NOT NULL AND NOT is_broken")
    return valid_files.selectExpr(
        "file.*", "IF(size(columns) > 0, columns, NULL) AS columns"
    )


def statistic_array(name: str, default: int) -> Column:
    """Return one statistic from :func:`compute_column_statistics` as an array with an element per column.

    For a header-only file, every element is ``default``.
    """
    return F.coalesce(f"columns.{name}", F.array_repeat(F.lit(default), "n_columns"))


def infer_schemas(records: DataFrame, headers: MaterializedFrame) -> DataFrame:
    """Return the ``headers`` of valid files with ``column_names``, ``column_types``, ``masks`` and ``value_counts``.

    Each column gets the narrowest type that is compatible with all of its values.
    """
    files = compute_column_statistics(
        split_records(records, headers),
        headers,
        mask=F.bit_and("mask"),
        n_values=F.count("value"),
    )
    masks = statistic_array("mask", spelling.ALL_TYPES_MASK)
    return files.withColumns(
        {
            "column_names": names.column_names("header"),
            "column_types": F.transform(masks, spelling.narrowest_type),
            "masks": masks,
            "value_counts": statistic_array("n_values", 0),
        }
    ).drop("columns")


def infer_types(
    records: DataFrame, min_pattern_records: int = _MIN_PATTERN_RECORDS
) -> DataFrame:
    """Return the headers of valid files with the same ``column_names`` and ``column_types`` as :func:`infer_schemas`.

    Most records in a long file have the same field types as its last record, so a fast-path regex is built from
    that record. A record that matches is well-formed and cannot change any column's type. Only the remaining
    records are tokenised and typed cell by cell.
    """
    last_record_aggs = F.expr("max(record_no) AS last_no"), F.expr(
        "max_by(line, record_no) AS last_line"
    )
    headers = pin(
        _with_fast_path_pattern(
            read_headers_with_aggregates(records, *last_record_aggs),
            min_pattern_records,
        )
    )
    lines = get_data_lines(records, headers, carry=["last_no", "usual"])
    slow_path_lines = lines.where(
        "record_no = last_no OR usual IS NULL OR regexp_instr(line, usual) = 0"
    )
    files = compute_column_statistics(
        split_lines(slow_path_lines), headers, mask=F.bit_and("mask")
    )
    types = F.transform(
        statistic_array("mask", spelling.ALL_TYPES_MASK), spelling.narrowest_type
    ).alias("column_types")
    return files.select(
        F.expr("* EXCEPT (columns, last_no, usual)"),
        names.column_names("header").alias("column_names"),
        types,
    )


def _with_fast_path_pattern(headers: DataFrame, min_records: int) -> DataFrame:
    """Replace ``last_line`` with the fast-path regex ``usual``, which is null for files that are too short or wide."""
    is_eligible = f"n_records >= {min_records} AND n_columns <= {_MAX_PATTERN_COLUMNS}"
    lines = headers.withColumn("line", F.expr(f"IF({is_eligible}, last_line, NULL)"))
    patterns = lines.withColumn("last_values", line_values()).withColumn(
        "usual", _fast_path_pattern()
    )
    return patterns.drop("line", "last_line", "last_values")


@cache
def _fast_path_pattern() -> Column:
    def get_field_pattern(mask: Column) -> Column:
        type_pattern = F.get(
            F.lit(_HARMLESS_FIELDS), F.bit_count(spelling.narrowest_type_bit(mask) - 1)
        )
        return F.when(mask == spelling.ALL_TYPES_MASK, "").otherwise(type_pattern)

    pattern = csv_text.build_record_pattern(
        F.transform(spelling.infer_type_masks("last_values"), get_field_pattern),
        F.col("delimiter"),
    )
    return F.when(F.array_size("last_values") == F.col("n_columns"), pattern)


def explode_schema_columns(schemas: DataFrame, *keep: str) -> DataFrame:
    """Explode inferred schemas into one row per column, retaining the file-level ``keep`` columns."""
    return schemas.selectExpr(
        *keep,
        "posexplode(arrays_zip(header, column_names, column_types, masks, value_counts))",
    ).selectExpr(
        *keep,
        "pos + 1 AS column_no",
        "col.header",
        "col.column_names AS column_name",
        "col.column_types AS column_type",
        "col.masks AS mask",
        "col.value_counts AS n_values",
    )


def extract_typed_values(records: DataFrame, schemas: DataFrame) -> DataFrame:
    """Return one row per non-null value, cast into the ``v_<type>`` column for its inferred column type."""
    rows = split_records(records, schemas, carry=["column_types"])
    values = cells(rows, "object_id", "record_no", "column_types").where(
        "value IS NOT NULL"
    )
    column_type = F.element_at("column_types", F.col("column_no"))
    value = F.col("value")
    typed_columns = (
        F.when(column_type == sql_type, value.cast(sql_type)).alias(name)
        for sql_type, name in _VALUE_COLUMNS.items()
    )
    return values.select("object_id", "record_no", "column_no", *typed_columns)


def with_sample_end(
    records: DataFrame, headers: MaterializedFrame, sample_size: int = SAMPLE_RECORDS
) -> MaterializedFrame:
    """Add ``sample_end`` to the headers: the last ``record_no`` among each file's first ``sample_size`` data records.

    Spark applies the row number limit before the shuffle, so even a large file shuffles only a few rows.
    """
    position = F.row_number().over(Window.partitionBy("object_id").orderBy("record_no"))
    sample_ends = (
        records.where("line <> ''")
        .select("object_id", "record_no", position.alias("position"))
        .where(F.col("position") <= sample_size + 1)
        .groupBy("object_id")
        .agg(F.max("record_no").alias("sample_end"))
    )
    return pin(headers.rows.join(sample_ends, "object_id"))


def check_sample_schemas(
    records: DataFrame, headers: MaterializedFrame, sample_size: int = SAMPLE_RECORDS
) -> DataFrame:
    """Infer each column's type from the first records of its file, and report type mismatches in the rest."""
    files = with_sample_end(records, headers.where("header IS NOT NULL"), sample_size)
    valid_rows = split_records(records, files, carry=["sample_end"]).where(
        "status = 'good'"
    )
    # A column has only a few distinct masks, so counting per mask finds the mismatches for any type in one pass.
    mask_counts = (
        cells(valid_rows, "object_id", "record_no", "sample_end")
        .groupBy(
            "object_id", "column_no", spelling.infer_type_mask("value").alias("mask")
        )
        .agg(
            F.expr("count_if(record_no <= sample_end) AS n_sampled"),
            F.expr("count(1) AS n_cells"),
            F.expr("min(record_no) AS first_no"),
        )
        .groupBy("object_id", "column_no")
        .agg(
            F.expr("sum(n_sampled) AS n_sampled"),
            F.expr("bit_and(mask) FILTER (WHERE n_sampled > 0) AS sample_mask"),
            F.expr("collect_list(struct(mask, n_cells, first_no)) AS tallies"),
        )
    )
    sample_mask = F.coalesce("sample_mask", F.lit(spelling.ALL_TYPES_MASK))
    mismatches = F.filter(
        "tallies",
        lambda entry: entry.mask.bitwiseAND(spelling.narrowest_type_bit(sample_mask))
        == 0,
    )
    n_mismatches = F.aggregate(
        mismatches.n_cells, F.lit(0).cast("bigint"), lambda acc, n_cells: acc + n_cells
    )
    columns = checkpoint(
        files.rows.selectExpr(
            "object_id", "delimiter", "posexplode(header) AS (pos, header)"
        )
        .withColumn("column_no", F.col("pos") + 1)
        .join(mask_counts, ["object_id", "column_no"], "left")
        .select(
            "object_id",
            "column_no",
            "header",
            spelling.narrowest_type(sample_mask).alias("sample_type"),
            F.zeroifnull("n_sampled").alias("n_sampled"),
            F.zeroifnull(n_mismatches).alias("n_misfits"),
            F.array_min(mismatches.first_no).alias("first_misfit_no"),
            "delimiter",
        )
    )
    mismatched_columns = columns.where("n_misfits > 0").select(
        "object_id", "first_misfit_no", "column_no", "delimiter"
    )
    token = F.element_at(
        csv_text.tokens(F.col("line"), F.col("delimiter")), F.col("column_no")
    )
    examples = (
        join_files(records, mismatched_columns)
        .where("record_no = first_misfit_no")
        .withColumn("token", token)
        .select(
            "object_id",
            "column_no",
            csv_text.unquote(F.col("token")).alias("first_misfit"),
        )
    )
    return columns.drop("delimiter").join(examples, ["object_id", "column_no"], "left")
