"""Helpers to avoid re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def add_columns_without_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns while preventing predicate pushdown from recomputing them in downstream filters.

    Catalyst pushes a filter below a projection by inlining the projected expressions, once per reference.
    It does not do this for generator output, so the columns are produced by a single-row generator.
    """
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )
