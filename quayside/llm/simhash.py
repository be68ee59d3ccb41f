"""Near-duplicate detection with SimHash (Charikar, 2002) and covering LSH (Pagh, 2016), which has no false negatives.

Each fingerprint is bucketed under several bit masks, chosen so that any ``radius`` bits are all excluded by at
least one mask. Two fingerprints within that Hamming distance therefore share a bucket in at least one table. Members
of an oversized bucket agree on all masked bits, so masks over the remaining bits split it with the same guarantee.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quayside.llm.components import EDGES_PER_TASK, find_component_roots, contract_edges
from quayside.llm.frames import map_batches, document_join_key, make_text_udf
from quayside.llm.texts import TextBatch, lengths_to_offsets, concat_ranges
from quayside.operators.joins import lookup_join
from quayside.operators.pinning import MaterializedFrame, checkpoint, pin

_FINGERPRINT_BITS = 64
_BUCKET_KEY = ["mask", "masked"]
_BUCKETS_PER_BATCH = 512


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return signed 64-bit masks extending ``base_mask``, such that some mask excludes any ``radius`` other bits.

    Each free bit is assigned a non-zero binary vector of length ``radius + 1``. A mask includes the bits whose vector
    has an odd dot product with the mask's vector. Any ``radius`` vectors are orthogonal to some non-zero vector.
    """
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    bit_values = [1 << bit for bit in range(_FINGERPRINT_BITS - 1)] + [
        -(1 << _FINGERPRINT_BITS - 1)
    ]
    free_bits = [value for value in bit_values if not base_mask & value]
    return [
        base_mask
        + sum(
            value
            for idx, value in enumerate(free_bits)
            if (vectors[idx % len(vectors)] & mask_vector).bit_count() % 2
        )
        for mask_vector in vectors
    ]


@dataclass(frozen=True)
class SimHash:
    """Finds and removes near-duplicates by linking fingerprints within a Hamming distance of ``radius``.

    A fingerprint is the bitwise majority of the XXH64 hashes of a text's ASCII-lowercased shingles. A text shorter
    than ``shingle_words`` is a single shingle. A null text or one with no words has fingerprint 0 and is linked
    like any other. ``bucket_limit`` and ``links_per_task`` limit the work per task and do not affect the result.
    """

    shingle_words: int = 3
    radius: int = 2
    seed: int = 42
    bucket_limit: int = 256
    links_per_task: int = EDGES_PER_TASK

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.radius < 0
            or self.bucket_limit < 2**self.radius
        ):
            raise ValueError(
                "Need shingle_words >= 1, radius >= 0 and bucket_limit >= 2 ** radius."
            )

    def components(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return the id, signed ``fingerprint``, ``component_id`` and ``component_size`` of each row.

        The component id is the smallest id in the connected component, and is null only if all its ids are null.
        Duplicate rows are preserved and each counts towards the size. Empty input gives an empty result.
        """
        grouped = self._grouped(docs, id_col, text_col)
        return grouped.select(
            F.col("key.id").alias(id_col),
            "fingerprint",
            "leader.component_id",
            "component_size",
        )

    def drop_duplicates(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Keep exactly one unmodified row per connected component: the one with the smallest id, nulls last.

        Ties on id are broken by a hash of the text, and only one copy of a duplicated row is kept.
        """
        members = self._grouped(docs, id_col, text_col).where("component_size > 1")
        key_counts = members.groupBy("key", F.expr("key = leader.key AS stays")).count()
        duplicate_keys = pin(key_counts.where("NOT stays OR count > 1").drop("count"))
        duplicate_leaders = pin(duplicate_keys.rows.where("stays"))

        keyed_df = docs.select(
            F.struct("*").alias("row"), document_join_key(id_col, text_col).alias("key")
        )
        deduped_df = keyed_df.join(duplicate_keys.join_side, "key", "anti")
        if duplicate_leaders.max_rows:
            deduped_df = deduped_df.unionByName(
                keyed_df.join(
                    duplicate_leaders.join_side, "key", "semi"
                ).dropDuplicates(["key"])
            )
        return deduped_df.select("row.*")

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges (``a``, ``b``) over distinct fingerprints, with the same connectivity as all pairs within ``radius``."""
        entries = self._filed(fingerprints.selectExpr("fingerprint", "0L AS mask"), [0])
        buckets = []
        while True:
            oversized = pin(
                entries.groupBy(_BUCKET_KEY)
                .count()
                .where(F.col("count") > self.bucket_limit)
                .drop("count")
            )
            if not oversized.max_rows:
                break
            buckets.append(
                _collect_bucket_members(
                    lookup_join(entries, oversized, _BUCKET_KEY, "anti")
                )
            )
            masks = [
                row.mask for row in oversized.rows.select("mask").distinct().collect()
            ]
            entries = checkpoint(
                self._filed(
                    lookup_join(entries, oversized, _BUCKET_KEY, "semi"), masks
                ).distinct()
            )
        return map_batches(
            reduce(DataFrame.union, buckets, _collect_bucket_members(entries)),
            self._forests,
            "a bigint, b bigint",
        )

    def _grouped(self, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
        """Compute the ``key``, ``fingerprint``, component ``leader`` and ``component_size`` of each row."""
        fingerprint = make_text_udf(docs.sparkSession, self._fingerprints, "bigint")(
            text_col
        )
        keyed_df = checkpoint(
            docs.select(
                document_join_key(id_col, text_col).alias("key"),
                fingerprint.alias("fingerprint"),
            )
        )
        keyed_df = keyed_df.withColumn(
            "rank",
            F.expr("struct(key.id IS NULL AS unnamed, key.id AS component_id, key)"),
        )
        joined_df = lookup_join(
            keyed_df, self._shared_fingerprints(keyed_df), "fingerprint", "left"
        )
        return joined_df.withColumn("leader", F.coalesce("leader", "rank")).fillna(
            1, ["component_size"]
        )

    def _shared_fingerprints(self, keyed_df: DataFrame) -> MaterializedFrame:
        """Return the ``leader`` and ``component_size`` of each fingerprint whose component has multiple rows."""
        groups = checkpoint(
            keyed_df.groupBy("fingerprint").agg(
                F.min("rank").alias("rank"), F.count("*").alias("n")
            )
        )
        roots = find_component_roots(self.links(groups), self.links_per_task)
        shared = lookup_join(
            groups.withColumn("node", F.col("fingerprint")), roots, "node", "left"
        )
        shared = shared.where("n > 1 OR root IS NOT NULL").withColumn(
            "root", F.coalesce("root", "node")
        )
        component_stats = shared.groupBy("root").agg(
            F.min("rank").alias("leader"), F.sum("n").alias("component_size")
        )
        return pin(
            lookup_join(shared, component_stats, "root").select(
                "fingerprint", "leader", "component_size"
            )
        )

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        words = TextBatch.of(texts).ascii_lower().words()
        line, space_offsets = words.joined()
        non_empty = np.flatnonzero(words.counts)
        widths = np.minimum(words.counts[non_empty], self.shingle_words)
        n_shingles = words.counts[non_empty] - widths + 1
        first_words = concat_ranges(words.bounds[non_empty], n_shingles)
        byte_ranges = zip(
            (space_offsets[first_words] + 1).tolist(),
            space_offsets[first_words + widths.repeat(n_shingles)].tolist(),
        )
        seed = self.seed
        hashes = np.array(
            [xxh64_intdigest(line[start:end], seed) for start, end in byte_ranges],
            np.uint64,
        )

        fingerprints = np.zeros(len(texts), np.uint64)
        starts = lengths_to_offsets(n_shingles)[:-1]
        for bit in range(_FINGERPRINT_BITS):
            votes = np.add.reduceat(hashes >> bit & 1, starts)
            fingerprints[non_empty[2 * votes > n_shingles]] |= np.uint64(1 << bit)
        return pa.array(fingerprints.view(np.int64))

    def _filed(self, entries: DataFrame, masks: list[int]) -> DataFrame:
        """Bucket each fingerprint under every covering mask that extends its current mask, which must be in ``masks``."""
        mask_map_args = (
            f"{mask}L, array({'L, '.join(map(str, covering_masks(self.radius, mask)))}L)"
            for mask in masks
        )
        exploded_df = entries.selectExpr(
            "fingerprint", f"explode(map({', '.join(mask_map_args)})[mask]) AS mask"
        )
        return exploded_df.withColumn("masked", F.expr("fingerprint & mask"))

    def _forests(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute Hamming distances within buckets and emit a spanning forest instead of every matching pair."""
        for batch in batches:
            for start in range(0, len(batch), _BUCKETS_PER_BATCH):
                buckets = batch["members"].slice(start, _BUCKETS_PER_BATCH)
                members = buckets.flatten().to_numpy()
                sizes = buckets.value_lengths().to_numpy()
                bits = members.view(np.uint64)
                bucket_ends = np.cumsum(sizes).repeat(sizes)
                indices, pairs = np.arange(len(members)), []
                for gap in range(1, sizes.max()):
                    indices = indices[indices + gap < bucket_ends[indices]]
                    matches = indices[
                        np.bitwise_count(bits[indices] ^ bits[indices + gap])
                        <= self.radius
                    ]
                    pairs.append(members[np.stack([matches, matches + gap])])
                nodes, roots = contract_edges(*np.hstack(pairs))
                yield pa.record_batch(
                    {"a": nodes[nodes != roots], "b": roots[nodes != roots]}
                )


def _collect_bucket_members(entries: DataFrame) -> DataFrame:
    """Collect the ``members`` of each bucket with more than one fingerprint."""
    buckets = entries.groupBy(_BUCKET_KEY).agg(
        F.collect_list("fingerprint").alias("members")
    )
    return buckets.where("size(members) > 1").select("members")
