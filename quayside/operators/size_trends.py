"""Model each feed's file size trend to detect truncated or abnormally large deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import lookup_join

MIN_FILES = 5
MIN_RESIDUAL_LIMIT = 0.1

_LOG_SIZE_SQL = "log1p(size_bytes)"
_DAYS_SINCE_ORIGIN_SQL = (
    "double(CAST(last_modified - origin AS DECIMAL(18, 6))) / 86400"
)


def fit_size_trends(files: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ln(1 + size) on days since ``origin`` for each feed.

    ``residual_limit`` is twice the residual standard error, with a floor of ``MIN_RESIDUAL_LIMIT``.
    Feeds with too few files or distinct timestamps are excluded.
    """
    files = files.where("size_bytes >= 0").select("feed", "size_bytes", "last_modified")
    feed_origins = (
        files.groupBy("feed")
        .agg(
            F.expr("min(last_modified) AS origin"),
            F.expr("max(last_modified) AS latest"),
            F.expr("count(1) AS n"),
        )
        .where(f"n >= {MIN_FILES} AND latest > origin")
    )
    return (
        lookup_join(files, feed_origins, "feed")
        .selectExpr(
            "feed",
            "origin",
            "n",
            f"{_LOG_SIZE_SQL} AS y",
            f"{_DAYS_SINCE_ORIGIN_SQL} AS x",
        )
        .groupBy("feed", "origin", "n")
        .agg(
            F.expr("regr_intercept(y, x) AS intercept"),
            F.expr("regr_slope(y, x) AS slope_per_day"),
            F.expr(
                "greatest(regr_syy(y, x) - regr_slope(y, x) * regr_sxy(y, x), 0) AS squares"
            ),
        )
        .selectExpr(
            "* EXCEPT (n, squares)",
            f"greatest(2 * sqrt(squares / (n - 2)), {MIN_RESIDUAL_LIMIT}D) AS residual_limit",
        )
    )


def classify_sizes(files: DataFrame, trends: DataFrame) -> DataFrame:
    """Compute ``expected_bytes`` for each file whose feed has a trend, and classify it as ``small``, ``large`` or ``normal``."""
    files = files.where("size_bytes >= 0").select(
        "object_id", "feed", "size_bytes", "last_modified"
    )
    return (
        lookup_join(files, trends, "feed")
        .withColumn(
            "fitted", F.expr(f"intercept + slope_per_day * ({_DAYS_SINCE_ORIGIN_SQL})")
        )
        .selectExpr(
            "object_id",
            "feed",
            "size_bytes",
            "exp(fitted) AS expected_bytes",
            f"""CASE WHEN {_LOG_SIZE_SQL} - fitted < -residual_limit THEN 'small'
                     WHEN {_LOG_SIZE_SQL} - fitted > residual_limit THEN 'large'
                     ELSE 'normal' END AS verdict""",
        )
    )
