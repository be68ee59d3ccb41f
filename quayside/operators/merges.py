"""Keyed merges: deduplication to the latest row per key, upserts and SCD Type 2 history."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import lookup_join
from quayside.operators.ordering import OrderedRows
from quayside.operators.pinning import pin


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], precedence: Column, summed: Sequence[str] = ()
) -> DataFrame:
    """Return the row with the highest ``precedence`` per key, with the ``summed`` columns totalled over the key.

    Unlike a window, this uses map-side aggregation, so a hot key shuffles only one row per task.
    """
    value_columns = [name for name in df.columns if name not in (*keys, *summed)]
    latest = F.max_by(F.struct(*value_columns), precedence).alias("_winner")
    aggregated = df.groupBy(*keys).agg(
        latest, *(F.sum(name).alias(name) for name in summed)
    )
    return aggregated.select(
        *(f"_winner.{name}" if name in value_columns else name for name in df.columns)
    )


def upsert(
    target: DataFrame,
    changes: DataFrame,
    key: str,
    combine: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge ``changes`` into ``target``, using ``combine`` to reduce the rows to one per key.

    If the changes are small enough to broadcast, unmatched target rows pass through without a shuffle.
    """
    changes = pin(combine(changes))
    if not changes.can_broadcast:
        return combine(target.unionByName(changes.rows))
    matched, unmatched = (
        lookup_join(target, changes.select(key), key, how) for how in ("semi", "anti")
    )
    return unmatched.unionByName(combine(matched.unionByName(changes.rows))).select(
        *target.columns
    )


def build_validity_periods(
    df: DataFrame, key: str, changed_at: str, tie_break: str, tracked: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history: the rows where a key's ``tracked`` values change, with ``valid_from`` and ``valid_to``.

    Among rows with the same key and timestamp, the one with the highest ``tie_break`` is kept. Rows with a null
    key or timestamp are dropped. The last period of each key has a null ``valid_to``.
    """
    states = get_latest_per_key(
        df.dropna(subset=[key, changed_at]), [key, changed_at], F.col(tie_break)
    )
    state = F.struct(*tracked)
    return (
        OrderedRows.of(states, [key], [changed_at])
        .with_previous(state, "_previous")
        .where(~state.eqNullSafe(F.col("_previous")))
        .with_next(F.col(changed_at), "valid_to")
        .rows.withColumnRenamed(changed_at, "valid_from")
        .drop("_previous")
    )
