"""Generate YAML source definitions of published tables for modelling tools and asset catalogs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quayside.operators.pinning import checkpoint
from quayside.sinks.lake import Lake, validate_location
from quayside.sinks.per_table import for_each_table
from quayside.sinks.read_back import describe_tables

# Quote names so that YAML parses values like "no" and "2025" as strings. Names never need escaping.
_DOCUMENT = 'sources:\n  - name: "%s"\n    tables:\n%s'
_TABLE_ENTRY = '      - name: "%s"\n        columns:\n%s'
_COLUMN_ENTRY = '          - name: "%s"\n            data_type: "%s"\n'


def _column_entry(name: Column, data_type: Column) -> Column:
    return F.format_string(_COLUMN_ENTRY, name, data_type)


def build_source_documents(tables: DataFrame) -> DataFrame:
    """Build one YAML ``document`` per dataset, with column and row totals, from ``describe_tables`` output."""
    table_name = F.substring_index("name", ".", -1)
    columns_yaml = F.array_join(
        F.zip_with("column_names", "column_types", _column_entry), ""
    )
    entry = F.struct(
        table_name.alias("name"),
        F.format_string(_TABLE_ENTRY, table_name, columns_yaml).alias("text"),
    )
    datasets = tables.groupBy(F.substring_index("name", ".", 1).alias("dataset")).agg(
        F.sort_array(F.collect_list(entry)).alias("entries"),
        F.sum(F.size("column_names")).alias("n_columns"),
        F.sum("n_rows").alias("n_rows"),
    )
    document = F.format_string(_DOCUMENT, "dataset", F.array_join("entries.text", ""))
    return datasets.select(
        "dataset",
        F.col("entries.name").alias("table_names"),
        "n_columns",
        "n_rows",
        document.alias("document"),
    )


def export_sources(
    lake: Lake, tables: DataFrame, location: str = "source-files"
) -> DataFrame:
    """Write ``<dataset>.yml`` files for the tables listed in the ``name`` column, and return the documents."""
    validate_location(location)

    def write_document(source: Row) -> None:
        lake.storage.write_text(
            lake.path(f"{location}/{source.dataset}") + ".yml", source.document
        )

    documents = checkpoint(build_source_documents(describe_tables(lake, tables)))
    for_each_table(documents, write_document)
    return documents
