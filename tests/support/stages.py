"""Helpers for collecting Spark stage metrics in tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from quayside.storage import unique_token


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return the metrics of each stage, such as ``inputRecords()`` and ``shuffleWriteBytes()``."""
    sc = spark.sparkContext
    job_group_id = unique_token()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # A busy application evicts skipped stages from the status store immediately.
    return [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
