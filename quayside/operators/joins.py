"""Fact-to-lookup joins that handle lookup tables of any size and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import settings
from quayside.operators.pinning import MaterializedFrame, checkpoint, pin

# Only this many of the most frequent keys are salted. Any other key holds less than 0.01% of the rows.
_MAX_HOT_KEYS = 10_000


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame | MaterializedFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``facts`` with ``lookup`` using an ``inner``, ``left``, ``semi`` or ``anti`` join.

    The lookup table's size is measured first. If it is within the broadcast limit, the facts are not shuffled.
    Otherwise both sides are shuffled and the hot keys of the facts are salted. Adaptive query execution cannot
    handle this skew: it does not split a skewed partition when the other side is an aggregate on the join key.
    """
    keys = [on] if isinstance(on, str) else list(on)
    lookup = pin(lookup)
    if lookup.can_broadcast:
        return facts.join(F.broadcast(lookup.rows), keys, how)
    lookup_df = (
        lookup.rows.select(*keys).distinct() if how in ("semi", "anti") else lookup.rows
    )
    return _salted_join(facts, lookup_df, keys, how)


def full_outer_join_all(key: str, *tables: DataFrame) -> DataFrame:
    """Full outer join the tables on ``key`` in a single shuffle.

    The tables must share no other column and have one value per key.
    """
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)
    aggregates = (
        F.expr(f"any_value(`{name}`, true) AS `{name}`")
        for name in unioned.columns
        if name != key
    )
    return unioned.groupBy(key).agg(*aggregates)


def anti_join_history(
    candidates: DataFrame | MaterializedFrame, history: DataFrame, key: str
) -> DataFrame:
    """Return the candidates (one per key) whose key is not in ``history``, which may be much larger.

    An anti join can only broadcast its right side, so it would shuffle the whole history for every batch.
    Instead, a small batch is broadcast and the history is only scanned for matching keys.
    """
    candidates = pin(candidates)
    existing_keys = history.select(key)
    if candidates.can_broadcast:
        existing_keys = F.broadcast(
            existing_keys.join(
                F.broadcast(candidates.rows.select(key)), key, "semi"
            ).distinct()
        )
    else:
        existing_keys = existing_keys.distinct()
    return candidates.rows.join(existing_keys, key, "anti")


def _salted_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join by salting the hot keys in ``facts`` and replicating their ``lookup`` rows for each salt value."""
    spark = facts.sparkSession
    rows_per_salt = settings.get_hot_key_threshold(spark)
    key_hash = F.xxhash64(*keys).alias("_key_hash")
    n_salts = F.least(
        F.ceil(F.col("count") / rows_per_salt),
        F.lit(4 * settings.get_parallelism(spark)),
    )
    hot_keys = checkpoint(
        facts.groupBy(key_hash)
        .count()
        .where(F.col("count") > rows_per_salt)
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS)
        .select("_key_hash", n_salts.alias("_n_slices"))
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        joined = df.select("*", key_hash).join(
            F.broadcast(hot_keys), "_key_hash", "left"
        )
        return joined.fillna(1, ["_n_slices"])

    # Hashing the partition id spreads duplicate rows across salts, and stays deterministic on task retries.
    row_hash = F.xxhash64(*facts.columns, F.spark_partition_id())
    salted = with_salt_count(facts).select(
        *facts.columns, F.pmod(row_hash, "_n_slices").alias("_slice")
    )
    lookup = lookup.withColumns(
        {key: F.col(key).cast(facts.schema[key].dataType) for key in keys}
    )
    replicated = with_salt_count(lookup).select(
        *lookup.columns, F.expr("explode(sequence(0, _n_slices - 1)) AS _slice")
    )
    return salted.join(replicated.hint("merge"), [*keys, "_slice"], how).drop("_slice")
