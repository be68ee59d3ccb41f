"""Validate files against the column-level data quality rules that data stewards define for each feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions import csv_text, spelling
from quayside.operators.csv_files import DIALECT_COLUMNS, split_records
from quayside.operators.joins import lookup_join
from quayside.operators.pinning import checkpoint, pin

RULE_KINDS = ["not_null", "unique", "between", "one_of"]

_ROW_VIOLATION_SQL = """
    CASE WHEN value IS NULL THEN kind = 'not_null'
         WHEN kind = 'between' THEN number IS NULL OR (number < low AND NOT isnan(low) OR number > high) IS TRUE
         WHEN kind = 'one_of' THEN array_contains(allowed, value) IS NOT TRUE
         ELSE false END"""
_STATUS_SQL = """
    CASE WHEN NOT is_known THEN 'unknown_kind'
         WHEN column_no = 0 THEN 'no_column'
         WHEN n_failed > 0 THEN 'failed'
         ELSE 'passed' END AS status"""


def validate_files(
    records: DataFrame, valid_files: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return one row per file and rule of its feed, with the violation count and the rule- and file-level results.

    ``valid_files`` comes from ``Deliveries.sound``. Rules are joined in as data, so all feeds are validated in one pass.
    """
    rules = pin(rules.withColumn("is_known", F.col("kind").isin(RULE_KINDS)))
    checks = checkpoint(
        lookup_join(valid_files, rules, "feed").selectExpr(
            *DIALECT_COLUMNS,
            "n_records",
            "rule_id",
            "is_known",
            "int(array_position(column_names, field_name)) AS column_no",
        )
    )
    checks_per_file = (
        checks.where("is_known AND column_no > 0")
        .groupBy(*DIALECT_COLUMNS)
        .agg(F.expr("collect_list(struct(rule_id, column_no)) AS checks"))
    )
    values = (
        split_records(records, checks_per_file, carry=["checks"])
        .selectExpr("object_id", "tokens", "inline(checks)")
        .select(
            "object_id",
            "rule_id",
            csv_text.unquote(F.expr("tokens[column_no - 1]")).alias("value"),
        )
    )
    # Only uniqueness checks need to shuffle the values; other rules are reduced to counts before the shuffle.
    failure_counts = (
        lookup_join(
            values, rules.select("rule_id", "kind", "low", "high", "allowed"), "rule_id"
        )
        .withColumn(
            "number",
            F.when(
                F.col("kind") == "between",
                spelling.cast_if_fits(F.col("value"), "double"),
            ),
        )
        .groupBy(
            "object_id",
            "rule_id",
            F.expr("IF(kind = 'unique', value, NULL) AS unique_value"),
        )
        .agg(
            F.expr("count(1) AS n_values"),
            F.expr(f"count_if({_ROW_VIOLATION_SQL}) AS n_failed"),
        )
        .groupBy("object_id", "rule_id")
        .agg(
            F.expr("sum(IF(unique_value IS NULL, n_failed, n_values - 1)) AS n_failed")
        )
    )
    return (
        checks.join(failure_counts, ["object_id", "rule_id"], "left")
        .selectExpr(
            "object_id",
            "rule_id",
            "n_records AS n_rows",
            "IF(is_known AND column_no > 0, coalesce(n_failed, 0), NULL) AS n_failed",
            _STATUS_SQL,
        )
        .withColumn(
            "file_passed",
            F.bool_and(F.col("status") == "passed").over(
                Window.partitionBy("object_id")
            ),
        )
    )
