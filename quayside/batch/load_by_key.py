"""Load CSV files by the object key in a run's configuration, writing each attempt to a new table."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quayside.operators import loads
from quayside.operators.joins import lookup_join
from quayside.operators.pinning import pin
from quayside.operators.routing import route_requests
from quayside.sinks.lake import Lake
from quayside.sinks.staged_load import StagedLoader
from quayside.sources.store import LANDING_BUCKET, ObjectStore
from quayside.sources.tables import SCHEMAS
from quayside.storage import unique_token

_JOB = "load-by-key"


def load_by_key(
    lake: Lake,
    store: ObjectStore,
    ingest_key: str,
    dataset: str | None = None,
    ingest_delete: bool = False,
    debug: bool = False,
) -> Row:
    """Load one file from the landing bucket in its own run and return its :func:`process_load_requests` row."""
    conf = {"ingest_key": ingest_key, "ingest_delete": ingest_delete, "debug": debug}
    if dataset is not None:
        conf["dataset"] = dataset
    request = (1, _JOB, unique_token(), "load", 1, json.dumps(conf))
    return process_load_requests(
        lake, store, lake.spark.createDataFrame([request], SCHEMAS["ingest_requests"])
    ).first()


def process_load_requests(
    lake: Lake, store: ObjectStore, requests: DataFrame
) -> DataFrame:
    """Process load requests, with the same result as running them sequentially in ``request_id`` order.

    Each request has ``request_id``, ``dag_id``, ``run_id``, ``task_id``, ``try_number`` and a JSON ``conf`` with
    ``ingest_key`` and optionally ``dataset``, ``ingest_delete`` and ``debug``. All requests are validated before
    anything is written, and a failed request does not block the others. Returns each request's ``status``,
    ``target_table`` and ``location`` (if loaded), ``source_deleted``, ``staging_kept``, ``failure`` (if its table
    was rejected) and source ``object_id``.
    """
    store = lake.private_copy(store)
    routes = pin(
        route_requests(requests).selectExpr(
            "*",
            "request_id AS load_no",
            f"'{LANDING_BUCKET}' AS bucket_name",
            "ingest_key AS object_key",
            "target_table AS slot",
            "ingest_delete AS deletes",
            "debug AS keep_staging",
        )
    )
    sources = loads.LoadSources(store, routes.where("status = 'ok'"))
    attempts = sources.attach(routes.rows)
    winners = loads.resolve_first_wins_with_deletes(
        attempts, lake.receipts().selectExpr("name AS slot")
    )
    planned_loads = loads.with_outcome(attempts, winners, any_deletes=True)
    planned_loads = pin(
        planned_loads.withColumn("publishes", F.col("status") == "loaded").drop(
            "is_sound"
        )
    )

    # If the target table already exists, stage the load only in debug mode, which retains the staging copy.
    loads_to_stage = planned_loads.where(
        "status = 'loaded' OR status = 'exists' AND debug"
    )
    results = StagedLoader(lake, f"{_JOB}-{unique_token()}").load(
        *sources.read(loads_to_stage)
    )
    outcomes = lookup_join(
        planned_loads.rows,
        results.select("load_no", "refusal", "failure"),
        "load_no",
        "left",
    )
    outcomes = outcomes.withColumn("status", F.coalesce("refusal", "status"))
    store.delete(results.rows.where("refusal IS NULL AND deletes"))
    return outcomes.selectExpr(
        "request_id",
        "status",
        "IF(status = 'loaded', target_table, NULL) AS target_table",
        "IF(status = 'loaded', location, NULL) AS location",
        "status = 'loaded' AND ingest_delete AS source_deleted",
        "status IN ('loaded', 'exists') AND debug AS staging_kept",
        "failure",
        "object_id",
    )
