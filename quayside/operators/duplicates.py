"""Operators for detecting duplicate files and grouping the folders that share them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions import paths
from quayside.operators.blocks import join_files
from quayside.operators.components import label_components
from quayside.operators.joins import lookup_join
from quayside.operators.ordering import OrderedRows
from quayside.operators.pinning import checkpoint


def find_duplicate_objects(objects: DataFrame) -> DataFrame:
    """Return the non-empty objects that share an eTag with an earlier object, with the original's ID and key."""
    objects = objects.where("size_bytes > 0").select(
        "object_id", "object_key", "etag", "last_modified"
    )
    originals = (
        objects.groupBy("etag")
        .agg(
            F.expr("min(struct(last_modified, object_id, object_key)) AS first"),
            F.expr("count(1) AS n_copies"),
        )
        .where("n_copies > 1")
        .selectExpr(
            "etag",
            "first.object_id AS original_id",
            "first.object_key AS original_key",
            "n_copies",
        )
    )
    duplicates = lookup_join(objects, originals, "etag").where(
        "object_id <> original_id"
    )
    return duplicates.select(
        "object_id", "object_key", "etag", "original_id", "original_key", "n_copies"
    )


def _filter_duplicate_fingerprints(files: DataFrame) -> DataFrame:
    duplicate_fingerprints = (
        files.groupBy("fingerprint").count().where("count > 1").select("fingerprint")
    )
    return lookup_join(files, duplicate_fingerprints, "fingerprint", "semi")


def find_identical_files(listing: DataFrame, records: DataFrame) -> DataFrame:
    """Return the objects that have the same sequence of lines as another object, with their duplicate group.

    Fingerprints are aggregated over lines, so no file is ever collected in a single task. A cheap, order-independent
    fingerprint rules out most files without a shuffle. Only the remaining candidates have their lines numbered, to
    compute a 192-bit fingerprint from the hashes of each line and its position.
    """
    unordered_hash = F.expr(
        "struct(count(1) AS n_lines, bit_xor(xxhash64(line)) AS hashes) AS fingerprint"
    )
    candidates = _filter_duplicate_fingerprints(
        checkpoint(records.groupBy("object_id").agg(unordered_hash))
    ).select("object_id")

    seeded_hashes = (
        F.bit_xor(F.xxhash64(F.lit(seed), "position", "line")) for seed in range(3)
    )
    files = checkpoint(
        OrderedRows.of(
            join_files(records, candidates, "semi"), ["object_id"], ["record_no"]
        )
        .with_row_number("position")
        .rows.groupBy("object_id")
        .agg(
            F.count("*").alias("n_lines"),
            F.concat_ws(":", *seeded_hashes).alias("fingerprint"),
        )
        .join(listing.select("object_id", "etag"), "object_id")
    )
    groups = files.groupBy("fingerprint").agg(
        F.expr("min(object_id) AS group_id"),
        F.expr("count(1) AS n_objects"),
        F.expr("count(DISTINCT etag) AS n_etags"),
    )
    duplicates = lookup_join(files, groups.where("n_objects > 1"), "fingerprint")
    return duplicates.select("object_id", "group_id", "n_objects", "n_lines", "n_etags")


def group_linked_folders(objects: DataFrame) -> DataFrame:
    """Group folders into connected components, where two folders are linked if they share a non-empty file.

    For each eTag, folders are linked only to the lexicographically smallest one, which yields the same
    components as linking every pair.
    """
    objects = objects.where(F.col("object_key").contains("/")).withColumn(
        "folder", paths.parent("object_key")
    )
    folder_etags = objects.where("size_bytes > 0").select("etag", "folder")
    hubs = folder_etags.groupBy("etag").agg(
        F.min("folder").alias("hub"), F.max("folder").alias("last")
    )
    edges = lookup_join(
        folder_etags, hubs.where("hub <> last").drop("last"), "etag"
    ).select("folder", "hub")
    folders = checkpoint(
        label_components(objects.groupBy("folder").count(), edges, "folder")
    )
    groups = folders.groupBy("component").agg(
        F.min("folder").alias("group_folder"),
        F.count("*").alias("n_folders"),
        F.sum("count").alias("n_objects"),
    )
    return lookup_join(folders, groups, "component").select(
        "folder", "group_folder", "n_folders", "n_objects"
    )
