"""Classify a column's semantic type (its ``meaning``) from its header and values.

The model is a table of feature counts per class, so training is a single deterministic aggregation.
Prediction starts with naive Bayes over the value profile and the header tokens. The estimate is refined with
the label counts of columns that have the same header, and then of those that also have the same value profile,
so an ambiguous header shared by different feeds does not cause misclassification.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions import names, spelling
from quayside.operators.csv_files import read_headers, split_records
from quayside.operators.inference import compute_column_statistics
from quayside.operators.joins import lookup_join

COLUMN_KEY = ["object_id", "column_no"]

_SMOOTHING = 0.5
# Weight (pseudo-count) of the current estimate when it is updated with the next, more specific label counts.
_PRIOR_VOTES = {"header": 1, "header_and_look": 2}


def extract_column_features(records: DataFrame) -> DataFrame:
    """Return one row per column of each valid file, with ``features`` as structs of ``kind`` and ``feature``."""
    headers = read_headers(records)
    value = F.col("value")
    files = compute_column_statistics(
        split_records(records, headers),
        headers,
        mask=F.bit_and("mask"),
        n_values=F.count(value),
        n_value_bytes=F.sum(F.octet_length(value)),
        n_digit_first=F.count_if(value.between("-", ":")),
        n_spaced=F.count_if(value.contains(" ")),
        n_fractions=F.count_if(value.contains(".") | value.contains(",")),
        n_time_marks=F.count_if(
            value.contains(":") | value.contains("/") | value.like("%-%-%")
        ),
        seen=F.expr("bit_or(IF(value IS NULL, 0L, shiftleft(1L, hash(value) & 63)))"),
    )
    columns = files.selectExpr("object_id", "columns", "posexplode(header)").selectExpr(
        "object_id",
        "pos + 1 AS column_no",
        "coalesce(col, '') AS header",
        "inline_outer(array(columns[pos]))",
    )
    value_profile = {
        "type": spelling.narrowest_type(F.col("mask")),
        "length": F.expr("int(log2(n_value_bytes / nullif(n_values, 0)))"),
        # Cardinality bucket: how many of the 64 hash bits are set, relative to the number expected for unique values.
        "variety": F.expr(
            "least(int(3 * bit_count(seen) / (64 * (1 - pow(63 / 64, nullif(n_values, 0))))), 2)"
        ),
        **{
            flag: F.expr(f"2 * n_{flag} > n_values")
            for flag in ("digit_first", "spaced", "fractions", "time_marks")
        },
    }
    value_features = F.array(
        *(F.concat_ws("=", F.lit(name), expr) for name, expr in value_profile.items())
    )
    header_tokens = F.array_distinct(F.split(F.lower(names.sanitise("header")), "_"))

    def build_feature(kind: str, text: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), text.alias("feature"))

    features = F.concat(
        F.transform(
            F.concat(value_features, header_tokens),
            lambda text: build_feature("trait", text),
        ),
        F.array(
            build_feature("any", F.lit("")),
            build_feature("header", F.col("header")),
            build_feature(
                "header_and_look", F.concat_ws("|", value_features, "header")
            ),
        ),
    )
    return columns.select(*COLUMN_KEY, features.alias("features"))


def train(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the model: the label count ``n`` per feature and ``meaning``, and each meaning's total ``n_labels``."""
    label_counts = (
        labels.where("meaning IS NOT NULL")
        .groupBy(*COLUMN_KEY, "meaning")
        .count()
        .join(features, COLUMN_KEY)
    )
    feature_counts = (
        label_counts.select("meaning", "count", F.inline("features"))
        .groupBy("kind", "feature", "meaning")
        .agg(F.sum("count").alias("n"))
    )
    return lookup_join(
        feature_counts,
        label_counts.groupBy("meaning").agg(F.sum("count").alias("n_labels")),
        "meaning",
    )


def predict(features: DataFrame, model: DataFrame) -> DataFrame:
    """Return each column's ``predicted`` meaning and its ``confidence``. Both are null if the model is empty."""
    column_window = Window.partitionBy(*COLUMN_KEY)
    matches = lookup_join(
        features.select(*COLUMN_KEY, F.inline("features")), model, ["kind", "feature"]
    )
    # Sum the log odds as decimals so that predictions do not depend on row order.
    evidence = matches.groupBy(*COLUMN_KEY, "meaning", "n_labels").agg(
        F.expr(
            f"sum(IF(kind = 'trait', CAST(log1p(n / {_SMOOTHING}D) AS DECIMAL(8, 5)), 0)) AS log_odds"
        ),
        F.expr("count_if(kind = 'trait') AS n_traits"),
        *(F.expr(f"sum(IF(kind = '{kind}', n, 0)) AS {kind}") for kind in _PRIOR_VOTES),
    )
    n_features = F.max("n_traits").over(column_window)
    score = (
        F.log("n_labels")
        + F.col("log_odds")
        - n_features * F.log(F.col("n_labels") + 2 * _SMOOTHING)
    )
    estimates = (
        evidence.withColumn("score", score)
        .withColumn("odds", F.exp(F.col("score") - F.max("score").over(column_window)))
        .withColumn("chance", F.col("odds") / F.sum("odds").over(column_window))
    )
    for kind, prior_weight in _PRIOR_VOTES.items():
        posterior = (F.col(kind) + prior_weight * F.col("chance")) / (
            F.sum(kind).over(column_window) + prior_weight
        )
        estimates = estimates.withColumn("chance", posterior)
    predictions = estimates.groupBy(*COLUMN_KEY).agg(
        F.expr("min_by(meaning, struct(-chance, meaning)) AS predicted"),
        F.expr("double(CAST(max(chance) AS DECIMAL(7, 6))) AS confidence"),
    )
    return features.select(*COLUMN_KEY).join(predictions, COLUMN_KEY, "left")


def compute_accuracy(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row with the number of usable labels and the fraction that were predicted correctly."""
    label_counts = (
        labels.where("meaning IS NOT NULL")
        .groupBy(*COLUMN_KEY, "meaning")
        .count()
        .join(predictions, COLUMN_KEY)
    )
    return label_counts.selectExpr(
        "coalesce(sum(count), 0) AS n_labels",
        "sum(IF(predicted = meaning, count, 0)) / sum(count) AS accuracy",
    )
