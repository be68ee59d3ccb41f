"""Data stewardship jobs that span all deliveries of a feed: versioning, schema evolution, validation and profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.batch.feed_merge import merge_feed, union_with_schema
from quayside.operators import feeds, meanings, profiles, rules, size_trends
from quayside.operators.feeds import Deliveries
from quayside.operators.pinning import checkpoint
from quayside.plans.feed_schemas import EPISODES, EPISODES_FEED
from quayside.sinks.lake import Lake
from quayside.sources.store import TableStore
from quayside.sources.tables import read_table


def _load_deliveries(
    spark: SparkSession, data_dir: str, feed: str | None = None
) -> Deliveries:
    return Deliveries.of(TableStore.open(spark, data_dir), feed)


def feed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a backfill inventory with each CSV file's feed, version, sequence number and current-version flag."""
    return feeds.build_version_inventory(
        feeds.feed_files(read_table(spark, data_dir, "store_objects"))
    )


def feed_schema_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one merged schema per feed that fits all its deliveries, along with the types inferred per file."""
    return feeds.merge_schemas(_load_deliveries(spark, data_dir).columns())


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect columns that were added, dropped, retyped or moved between consecutive deliveries."""
    return feeds.detect_schema_changes(_load_deliveries(spark, data_dir).columns())


def version_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unchanged, added and removed records in each version to show what a reload would change."""
    return feeds.diff_versions(_load_deliveries(spark, data_dir))


def feed_union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the ward episode deliveries, whose schemas differ, by column name and publish them as one typed table.

    Malformed files are excluded and listed in ``quarantine.wards_episodes``.
    """
    lake = Lake.of_session(spark)
    deliveries = _load_deliveries(spark, data_dir, EPISODES_FEED)
    valid_files = deliveries.sound()
    lake.replace(
        deliveries.files.rows.join(valid_files.rows, "object_id", "anti"),
        "quarantine.wards_episodes",
    )
    return lake.replace(
        union_with_schema(deliveries, valid_files, EPISODES).drop("last_modified"),
        f"{EPISODES_FEED}_all",
    )


def holding_table_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each well-formed file against its feed's rules and publish the results to ``stewardship.validation``."""
    deliveries = _load_deliveries(spark, data_dir)
    rules_df = read_table(spark, data_dir, "column_rules")
    results_df = rules.validate_files(
        deliveries.records, deliveries.sound().rows, rules_df
    )
    return Lake.of_session(spark).replace(results_df, "stewardship.validation")


def validated_feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the ward deliveries that pass validation into one table with the latest row of each episode."""
    store = TableStore.open(spark, data_dir)
    rules_df = read_table(spark, data_dir, "column_rules")
    merged_df = merge_feed(
        Lake.of_session(spark), store, EPISODES_FEED, EPISODES, "episode_id", rules_df
    )
    return merged_df.select(*EPISODES, "object_id", "n_versions")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every feed column with exact counts, the most frequent value and the numeric range."""
    deliveries = _load_deliveries(spark, data_dir)
    valid_files = deliveries.sound()
    return profiles.profile_columns(deliveries.values(valid_files), valid_files.rows)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each feed column to help distinguish keys from categorical columns."""
    deliveries = _load_deliveries(spark, data_dir)
    return profiles.estimate_cardinalities(deliveries.values(deliveries.sound()))


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of each numeric feed column as a basis for validation thresholds."""
    deliveries = _load_deliveries(spark, data_dir)
    return profiles.estimate_quantiles(deliveries.values(deliveries.sound()))


def column_meaning_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the data stewards' ``train`` labels and predict the semantic type of every column.

    The model is saved as ``stewardship.meaning_model`` and its accuracy on the ``test`` labels as
    ``stewardship.meaning_accuracy``.
    """
    lake = Lake.of_session(spark)
    labels_df = read_table(spark, data_dir, "column_labels")
    features_df = checkpoint(
        meanings.extract_column_features(TableStore.open(spark, data_dir).all_records())
    )
    model_df = lake.replace(
        meanings.train(features_df, labels_df.where("fold = 'train'")),
        "stewardship.meaning_model",
    )
    predictions_df = checkpoint(meanings.predict(features_df, model_df))
    lake.replace(
        meanings.compute_accuracy(predictions_df, labels_df.where("fold = 'test'")),
        "stewardship.meaning_accuracy",
    )
    return predictions_df


def delivery_size_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a size trend per feed, save it to ``stewardship.size_trends`` and flag deliveries that are outliers."""
    files_df = feeds.feed_files(read_table(spark, data_dir, "store_objects"))
    trends_df = Lake.of_session(spark).replace(
        size_trends.fit_size_trends(files_df), "stewardship.size_trends"
    )
    return size_trends.classify_sizes(files_df, trends_df)
