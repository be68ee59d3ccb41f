"""The seven SQL types allowed in published tables, and the mappings from other types to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from quayside.functions import times
from quayside.operators.joins import lookup_join

_ALLOWED_TYPES = (
    LongType,
    IntegerType,
    DoubleType,
    StringType,
    BooleanType,
    DateType,
    TimestampNTZType,
)
_WIDENED_TYPES = {ByteType: "int", ShortType: "int", FloatType: "double"}
_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Above this scale, casting a small decimal to a string may produce scientific notation.
_PLAIN_DECIMAL_SCALE = 6

# Maps the string form of a Parquet logical type to a SQL type. The first matching branch applies.
_FOOTER_TYPE_SQL = """
    CASE WHEN logical_type = 'int64' THEN 'BIGINT'
         WHEN logical_type LIKE 'Interval%' THEN NULL
         WHEN logical_type LIKE 'Int%' THEN IF(physical_type = 'INT64', 'BIGINT', 'INTEGER')
         WHEN logical_type LIKE 'Float%' THEN 'DOUBLE'
         WHEN logical_type LIKE 'String%' OR logical_type = 'Object' THEN 'VARCHAR'
         WHEN logical_type LIKE 'Bool%' THEN 'BOOLEAN'
         WHEN logical_type LIKE 'Timestamp%' THEN 'TIMESTAMP'
         WHEN logical_type LIKE 'Date%' THEN 'DATE'
         WHEN logical_type = 'None' THEN physical_type END"""
_FALLBACK_TYPE = "VARCHAR"


def _normalise_column(column: Column, data_type: DataType) -> Column:
    if isinstance(data_type, _ALLOWED_TYPES):
        return column
    if isinstance(data_type, TimestampType):
        return times.to_utc_timestamp_ntz(column)
    if isinstance(data_type, _NESTED_TYPES):
        return F.to_json(column, _JSON_OPTIONS)
    if isinstance(data_type, BinaryType):
        return F.hex(column)
    if isinstance(data_type, DecimalType) and data_type.scale > _PLAIN_DECIMAL_SCALE:
        return F.replace(F.format_number(column, data_type.scale), F.lit(","))
    return column.cast(_WIDENED_TYPES.get(type(data_type), "string"))


def normalise_types(df: DataFrame) -> DataFrame:
    """Losslessly convert every column to an allowed type.

    Narrow numeric types are widened, zoned timestamps become ``TIMESTAMP_NTZ`` in UTC, nested values are
    serialised to JSON and any other unsupported type becomes a string.
    """
    columns = {
        field.name: F.col(f"`{field.name.replace('`', '``')}`") for field in df.schema
    }
    return df.select(
        *(
            _normalise_column(columns[field.name], field.dataType).alias(field.name)
            for field in df.schema
        )
    )


def _with_sql_type(footers: DataFrame) -> DataFrame:
    mapped_df = footers.withColumn("mapped", F.expr(_FOOTER_TYPE_SQL))
    return mapped_df.withColumn("sql_type", F.coalesce("mapped", F.lit(_FALLBACK_TYPE)))


def build_column_lists(footers: DataFrame) -> DataFrame:
    """Return the SQL column types and DDL column list for each Parquet file, based on its footer."""
    columns_df = _with_sql_type(footers)
    entry = F.struct(
        "column_no",
        "sql_type",
        F.concat_ws(" ", "field_name", "sql_type").alias("declaration"),
    )
    files_df = columns_df.groupBy("object_id").agg(
        F.count("*").alias("n_columns"),
        F.count_if(F.isnull("mapped")).alias("n_fallbacks"),
        F.sort_array(F.collect_list(entry)).alias("entries"),
    )
    return files_df.select(
        "object_id",
        "n_columns",
        "n_fallbacks",
        F.col("entries.sql_type").alias("sql_types"),
        F.array_join("entries.declaration", ",\n").alias("column_list"),
    )


def find_type_conflicts(footers: DataFrame, files: DataFrame) -> DataFrame:
    """Find columns whose SQL type differs between ``files`` of the same ``feed``, with a file count for each type."""
    type_counts = (
        lookup_join(
            _with_sql_type(footers), files.select("object_id", "feed"), "object_id"
        )
        .groupBy("feed", "field_name", "sql_type")
        .agg(
            F.count_distinct("object_id").alias("n_files"),
            F.min("object_id").alias("example_id"),
        )
    )
    # Each window partition has only one row per type, regardless of the number of files.
    column_window = Window.partitionBy("feed", "field_name")
    is_most_common = (
        F.row_number().over(column_window.orderBy(F.desc("n_files"), "sql_type")) == 1
    )
    ranked_df = type_counts.withColumns(
        {"is_commonest": is_most_common, "n_types": F.count("*").over(column_window)}
    )
    return ranked_df.where("n_types > 1").drop("n_types")
