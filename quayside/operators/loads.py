"""Resolve a whole batch of load requests at once, with the same result as running them sequentially.

A load attempt is a row with a unique ``load_no`` (its sequence number), the ``ADDRESS_COLUMNS`` of its source,
a ``slot`` (its target, such as a table name) and ``deletes`` (whether a successful load deletes the source).
Only the winning attempts need to be converted and written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.csv_files import DIALECT_COLUMNS, read_headers, with_validity
from quayside.operators.inference import infer_schemas, infer_types
from quayside.operators.joins import lookup_join
from quayside.operators.pinning import MaterializedFrame, pin
from quayside.sources.store import (
    ADDRESS_COLUMNS,
    ObjectStore,
    filter_records_by_objects,
)

_HEADER_COLUMNS = [*DIALECT_COLUMNS, "header", "n_records"]


class LoadSources:
    """The source objects of a set of load attempts, each validated once however many attempts reference it.

    ``prior_validations`` holds the ``object_id`` and ``is_sound`` of objects that were already validated,
    which are not validated again.
    """

    def __init__(
        self,
        store: ObjectStore,
        attempts: MaterializedFrame,
        prior_validations: DataFrame | None = None,
    ) -> None:
        objects = unvalidated = store.find(attempts)
        if prior_validations is not None:
            validated = lookup_join(
                prior_validations, objects.select("object_id"), "object_id", "semi"
            ).groupBy("object_id")
            objects = pin(
                objects.rows.join(
                    validated.agg(F.bool_and("is_sound").alias("was_sound")),
                    "object_id",
                    "left",
                )
            )
            unvalidated = objects.where("was_sound IS NULL")
        self._store = store
        self._has_read_all = prior_validations is None
        self._records = store.records(unvalidated)
        headers = read_headers(self._records).select(*_HEADER_COLUMNS)
        files = with_validity(self._records, headers, objects.rows)
        self._files = pin(
            files
            if prior_validations is None
            else files.withColumn("is_sound", F.nvl("was_sound", "is_sound"))
        )

    def attach(self, attempts: DataFrame) -> DataFrame:
        """Add ``object_id`` and ``is_sound``, which are null where the source is missing."""
        return lookup_join(
            attempts,
            self._files.select(*ADDRESS_COLUMNS, "object_id", "is_sound"),
            ADDRESS_COLUMNS,
            "left",
        )

    def read(self, loads: DataFrame | MaterializedFrame) -> tuple[DataFrame, DataFrame]:
        """Return the records of the loads' valid sources, and the loads joined with their source's inferred schema."""
        loads = pin(loads)
        if self._has_read_all and self._store.can_filter_records:
            records = filter_records_by_objects(self._records, loads)
            files = infer_schemas(records, self._files.select(*_HEADER_COLUMNS))
        else:
            records = self._store.records(
                loads.rows.select("object_id", *ADDRESS_COLUMNS).distinct()
            )
            files = infer_types(records)
        return records, lookup_join(files, loads, "object_id")


def _select_valid_attempts(attempts: DataFrame) -> DataFrame:
    return attempts.where("is_sound").select("slot", "load_no", "object_id", "deletes")


def _pick_per_slot(candidates: DataFrame, agg_name: str) -> DataFrame:
    selected = F.expr(f"{agg_name}(struct(load_no, object_id, deletes)) AS claim")
    return candidates.groupBy("slot").agg(selected).select("slot", "claim.*")


def resolve_first_wins(attempts: DataFrame, loaded_slots: DataFrame) -> DataFrame:
    """Return the first valid attempt for each slot that is not in ``loaded_slots``."""
    return _pick_per_slot(_select_valid_attempts(attempts), "min").join(
        loaded_slots, "slot", "anti"
    )


def resolve_last_wins(attempts: DataFrame, loaded_slots: DataFrame) -> DataFrame:
    """Return the last valid attempt for each slot, unless ``loaded_slots`` has the same or a later ``load_no``."""
    latest_loads = loaded_slots.groupBy("slot").agg(F.max("load_no").alias("filled_by"))
    winners = _pick_per_slot(_select_valid_attempts(attempts), "max").join(
        latest_loads, "slot", "left"
    )
    return winners.where("filled_by IS NULL OR filled_by < load_no").drop("filled_by")


def resolve_first_wins_with_deletes(
    attempts: DataFrame, loaded_slots: DataFrame
) -> MaterializedFrame:
    """Like :func:`resolve_first_wins`, but a winner with ``deletes`` set removes its source for all later attempts.

    The first candidate for a slot is guaranteed to win unless an earlier candidate might delete its source. Each
    iteration resolves the guaranteed winners; a second is needed only if several slots request the same object.
    """
    candidates = (
        _select_valid_attempts(attempts)
        .groupBy("slot", "object_id")
        .agg(
            F.expr("min(load_no) AS load_no"),
            F.expr("min_by(deletes, load_no) AS deletes"),
        )
    )
    pending = pin(candidates.join(loaded_slots, "slot", "anti"))
    resolved = []
    while True:
        first_per_slot = pin(
            _with_is_deleted(_pick_per_slot(pending.rows, "min"), pending)
        )
        winners = first_per_slot.where("NOT is_deleted").select(*pending.rows.columns)
        resolved.append(winners)
        if first_per_slot.rows.where("is_deleted").isEmpty():
            return reduce(MaterializedFrame.union, resolved)
        remaining = lookup_join(pending.rows, winners.select("slot"), "slot", "anti")
        pending = pin(
            _with_is_deleted(remaining, winners)
            .where("NOT is_deleted")
            .drop("is_deleted")
        )


def _with_is_deleted(attempts: DataFrame, loads: MaterializedFrame) -> DataFrame:
    """Add ``is_deleted``: whether an earlier load in ``loads`` deletes the attempt's source."""
    first_delete_no = F.expr("min(load_no) AS _deleted_by")
    deletions = loads.narrowed(
        lambda df: df.where("deletes").groupBy("object_id").agg(first_delete_no)
    )
    joined = lookup_join(attempts, deletions, "object_id", "left")
    return joined.withColumn(
        "is_deleted", F.expr("(_deleted_by < load_no) IS TRUE")
    ).drop("_deleted_by")


def with_outcome(
    attempts: DataFrame,
    winners: MaterializedFrame,
    *,
    any_deletes: bool = False,
    beaten: str = "exists",
) -> DataFrame:
    """Replace the ``ok`` status of accepted attempts with their outcome.

    The outcome is ``missing``, ``bad_csv``, ``loaded`` or, for a valid attempt that lost, the value of ``beaten``.
    """
    if any_deletes:
        attempts = _with_is_deleted(attempts, winners)
        attempts = attempts.withColumn(
            "object_id", F.expr("IF(is_deleted, NULL, object_id)")
        ).drop("is_deleted")
    outcome = f"""CASE WHEN status <> 'ok' THEN status
                       WHEN object_id IS NULL THEN 'missing'
                       WHEN NOT is_sound THEN 'bad_csv'
                       WHEN _has_won THEN 'loaded'
                       ELSE '{beaten}' END"""
    joined = attempts.join(
        winners.join_side.selectExpr("load_no", "true AS _has_won"), "load_no", "left"
    )
    return joined.withColumn("status", F.expr(outcome)).drop("_has_won")


def propagate_rejections(outcomes: DataFrame, results: MaterializedFrame) -> DataFrame:
    """Copy a load's ``refusal`` and ``failure`` to the losing attempts for its slot, which would fail the same way."""
    is_affected = F.expr("refusal IS NOT NULL AND status IN ('exists', 'superseded')")
    updates = {
        "status": F.when(is_affected, F.col("refusal")).otherwise(F.col("status"))
    }
    joined = lookup_join(
        outcomes,
        results.where("refusal IS NOT NULL").select("slot", "refusal", "failure"),
        "slot",
        "left",
    )
    return joined.withColumns(
        updates | {"failure": F.when(is_affected, F.col("failure"))}
    ).drop("refusal")
