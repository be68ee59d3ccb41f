"""Reports on loaded tables, computed by reading each table back from the catalog."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.pinning import checkpoint, create_literal_df
from quayside.sinks.lake import Lake
from quayside.sinks.per_table import paginate_tables

_COLUMN_INFO_SCHEMA = (
    "name STRING, column_no INT, column_name STRING, column_type STRING"
)
_TABLE_INFO_SCHEMA = (
    "name STRING, column_names ARRAY<STRING>, column_types ARRAY<STRING>"
)

# Builds a single report query over several tables, keyed by table name.
_ReportBuilder = Callable[[SparkSession, dict[str, DataFrame]], DataFrame]


def describe_tables(lake: Lake, tables: DataFrame) -> DataFrame:
    """Return ``column_names``, ``column_types`` and ``n_rows`` for each table listed in the ``name`` column."""
    return _build_paginated_report(
        lake, tables, _build_table_report, f"{_TABLE_INFO_SCHEMA}, n_rows BIGINT"
    )


def describe_columns(lake: Lake, tables: DataFrame) -> DataFrame:
    """Return ``n_rows``, ``n_nulls`` and ``n_distinct`` for each column of the tables listed in ``name``."""
    return _build_paginated_report(
        lake,
        tables,
        _build_column_report,
        f"{_COLUMN_INFO_SCHEMA}, n_rows BIGINT, n_nulls BIGINT, n_distinct BIGINT",
    )


def describe_sources(lake: Lake, tables: DataFrame, source: str) -> DataFrame:
    """Return each column's ``table_format`` and ``n_files``, the number of ``source`` values that populate it."""
    build_report = partial(_build_source_report, lake, source)
    return _build_paginated_report(
        lake,
        tables,
        build_report,
        "name STRING, column_no INT, table_format STRING, n_files BIGINT",
    )


def _build_paginated_report(
    lake: Lake, tables: DataFrame, build_report: _ReportBuilder, schema: str
) -> DataFrame:
    """Union the reports for all pages of tables, checkpointing each one to keep the query plan small."""
    page_reports = [
        checkpoint(
            build_report(lake.spark, {name: lake.table(name) for (name,) in page})
        )
        for page in paginate_tables(tables.select("name"))
    ]
    return (
        _union_all(page_reports)
        if page_reports
        else create_literal_df(lake.spark, [], schema)
    )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)


def _build_table_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    schemas = [
        {
            "name": name,
            "column_names": df.columns,
            "column_types": [dtype for _, dtype in df.dtypes],
        }
        for name, df in tables.items()
    ]
    counts_df = (
        _union_all(df.select(F.lit(name).alias("name")) for name, df in tables.items())
        .groupBy("name")
        .count()
    )
    report_df = create_literal_df(spark, schemas, _TABLE_INFO_SCHEMA).join(
        counts_df, "name", "left"
    )
    return report_df.fillna(0).withColumnRenamed("count", "n_rows")


def _build_source_report(
    lake: Lake, source: str, spark: SparkSession, tables: dict[str, DataFrame]
) -> DataFrame:
    def flag_populated_columns(name: str, df: DataFrame) -> DataFrame:
        flags = F.array(*(F.bool_or(df[column].isNotNull()) for column in df.columns))
        return (
            df.groupBy(source)
            .agg(flags.alias("flags"))
            .select(F.lit(name).alias("name"), F.posexplode("flags"))
        )

    formats = {name: lake.format_of(name) for name in tables}
    columns = [
        {"name": name, "column_no": column_no, "table_format": formats[name]}
        for name, df in tables.items()
        for column_no, column in enumerate(df.columns, 1)
        if column != source
    ]
    grouped_flags = _union_all(
        flag_populated_columns(name, df) for name, df in tables.items()
    ).groupBy("name", F.expr("pos + 1 AS column_no"))
    columns_df = create_literal_df(
        spark, columns, "name STRING, column_no INT, table_format STRING"
    )
    return columns_df.join(
        grouped_flags.agg(F.count_if("col").alias("n_files")),
        ["name", "column_no"],
        "left",
    ).fillna(0)


def _explode_cells(name: str, df: DataFrame) -> DataFrame:
    # Adding zero normalizes -0.0 to 0.0, so that the two equal values cast to the same string.
    cast_exprs = (
        f"string(`{column}`{' + 0' if dtype == 'double' else ''})"
        for column, dtype in df.dtypes
    )
    return df.selectExpr(
        f"'{name}' AS name", f"posexplode(array({', '.join(cast_exprs)}))"
    )


def _build_column_report(
    spark: SparkSession, tables: dict[str, DataFrame]
) -> DataFrame:
    columns = [
        {
            "name": name,
            "column_no": column_no,
            "column_name": column,
            "column_type": dtype,
        }
        for name, df in tables.items()
        for column_no, (column, dtype) in enumerate(df.dtypes, 1)
    ]
    counts_df = (
        _union_all(_explode_cells(name, df) for name, df in tables.items())
        .groupBy("name", F.expr("pos + 1 AS column_no"), "col")
        .count()
        .groupBy("name", "column_no")
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(count) FILTER (WHERE col IS NULL) AS n_nulls"),
            F.expr("count(col) AS n_distinct"),
        )
    )
    return (
        create_literal_df(spark, columns, _COLUMN_INFO_SCHEMA)
        .join(counts_df, ["name", "column_no"], "left")
        .fillna(0)
    )
