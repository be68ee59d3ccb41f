"""SparkSession setup for the CLI and accessors for the Spark settings used by the library."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

BROADCAST_BYTES_CONF = "spark.quayside.broadcastBytes"
HOT_KEY_ROWS_CONF = "spark.quayside.hotKeyRows"
LAKE_ROOT_CONF = "spark.quayside.lake"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Long-running consumers checkpoint in every batch, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Reuse generated classes across batches and streams; a single batch fills the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Profiling keeps one sketch per column. Above this threshold (default 128), Spark uses sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Recording the Python call site of every expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("quayside").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for checkpoints and scratch tables, which must be accessible to all executors.

    It is read from ``spark.checkpoint.dir``. If that is unset, only local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="quayside-"))
    return sc.getCheckpointDir()


def configure_rocksdb_state_store(spark: SparkSession) -> None:
    """Use the RocksDB state store with changelog checkpointing for new streams, unless a provider is already set."""
    if spark.conf.get(f"{_STATE_STORE_CONF_PREFIX}.providerClass", None) is None:
        spark.conf.set(f"{_STATE_STORE_CONF_PREFIX}.providerClass", _ROCKSDB_PROVIDER)
        spark.conf.set(
            f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled", "true"
        )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size of a broadcast table in bytes, or a negative value if broadcast is disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(64 * 1024 * 1024)))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a join key is treated as skewed and split across multiple tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, "20000"))


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to fully utilise the cluster."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
