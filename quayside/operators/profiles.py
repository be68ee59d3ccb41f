"""Exact and approximate statistics for uploads and for the column values in ``Deliveries.values``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import spelling

# 2^14 registers give a standard error of 0.8% in at most 16 KB per sketch.
SKETCH_PRECISION = 14

_COLUMN_KEY = ["feed", "column_name"]
_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
# The rank error of an approximate quantile is at most the value count divided by this accuracy.
_QUANTILE_ACCURACY = 2000


def distinct_sketch(column: Column | str) -> Column:
    """Aggregate values into a mergeable HyperLogLog sketch. Hashing them first ensures empty strings are counted."""
    return F.hll_sketch_agg(F.xxhash64(column), SKETCH_PRECISION)


def build_monthly_sketches(uploads: DataFrame) -> DataFrame:
    """Return the upload count and an HLL sketch of the eTags for each dataset and arrival month."""
    by_month = uploads.groupBy(
        F.expr("lower(dir_name) AS dataset"),
        F.expr("left(string(received_at), 7) AS month"),
    )
    return by_month.agg(
        F.count("*").alias("n_uploads"), distinct_sketch("etag").alias("sketch")
    )


def estimate_distinct_etags(sketches: DataFrame) -> DataFrame:
    """Estimate each dataset's distinct eTag count per month and overall (``all``) from :func:`build_monthly_sketches`."""
    by_period = sketches.selectExpr(
        "*", "explode(array(month, 'all')) AS period"
    ).groupBy("dataset", "period")
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return by_period.agg(
        F.sum("n_uploads").alias("n_uploads"), estimate.alias("approx_etags")
    )


def profile_columns(values: DataFrame, valid_files: DataFrame) -> DataFrame:
    """Compute exact statistics for each column, including columns that appear only in files without records.

    Values are pre-aggregated into counts, so all other expressions are evaluated once per distinct value.
    """
    header_columns = valid_files.selectExpr(
        "feed", "explode(column_names) AS column_name", "NULL AS value", "0 AS n"
    )
    return (
        values.selectExpr("*", "1 AS n")
        .unionByName(header_columns)
        .groupBy(*_COLUMN_KEY, "value")
        .agg(F.sum("n").alias("n"))
        .withColumn("number", spelling.cast_if_fits(F.col("value"), "double"))
        .groupBy(*_COLUMN_KEY)
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(IF(value IS NULL, n, 0)) AS n_nulls"),
            F.expr("count(value) AS n_distinct"),
            F.expr("max(length(value)) AS max_length"),
            F.expr(
                "min_by(value, struct(-n, value)) FILTER (WHERE value IS NOT NULL) AS top_value"
            ),
            F.expr("max(n) FILTER (WHERE value IS NOT NULL) AS top_count"),
            F.expr("sum(IF(number IS NULL, 0, n)) AS n_numeric"),
            F.expr("min(number) AS min_number"),
            F.expr("max(number) AS max_number"),
        )
    )


def estimate_cardinalities(values: DataFrame) -> DataFrame:
    """Return the non-null count and approximate distinct count of each column that has non-null values."""
    return (
        values.where("value IS NOT NULL")
        .groupBy(*_COLUMN_KEY)
        .agg(
            F.count("*").alias("n_values"),
            F.hll_sketch_estimate(distinct_sketch("value")).alias("estimate"),
        )
        .selectExpr(
            *_COLUMN_KEY, "n_values", "least(estimate, n_values) AS approx_distinct"
        )
    )


def estimate_quantiles(values: DataFrame) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of each column whose non-null values are mostly numeric."""
    return (
        values.where("value IS NOT NULL")
        .withColumn("number", spelling.cast_if_fits(F.col("value"), "double"))
        .groupBy(*_COLUMN_KEY)
        .agg(
            F.count("*").alias("n_values"),
            F.count("number").alias("n_numbers"),
            F.percentile_approx(
                "number", list(_QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .where("2 * n_numbers > n_values")
        .selectExpr(
            *_COLUMN_KEY,
            "n_numbers",
            *(f"quantiles[{index}] AS {name}" for index, name in enumerate(_QUANTILES)),
        )
    )
