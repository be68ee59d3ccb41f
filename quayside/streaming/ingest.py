"""Event-driven ingest: publish each notified CSV file as a typed table and record every message's outcome.

A batch produces the same result as processing its messages sequentially in ``message_id`` order, but all of
its files are validated in one job and only those that will be published are converted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import paths
from quayside.operators import loads, notifications
from quayside.operators.joins import anti_join_history, lookup_join
from quayside.operators.merges import get_latest_per_key
from quayside.operators.pinning import MaterializedFrame, checkpoint, pin
from quayside.operators.routing import ROUTING_FIELDS, Layout, route_uploads
from quayside.sinks.batch_log import COMPACTION_FACTOR, BatchLog
from quayside.sinks.lake import Lake
from quayside.sinks.staged_load import StagedLoader
from quayside.sinks.typed_files import write_typed_files
from quayside.sources.store import ObjectStore
from quayside.storage import unique_token
from quayside.streaming.consumer import ArchiveConsumer, OrderedConsumer

LEDGER_SCHEMA = (
    "message_id BIGINT, received_at TIMESTAMP_NTZ, status STRING, principal STRING, etag STRING, source STRING, "
    "object_id BIGINT, slot STRING, target_table STRING, location STRING, folder STRING, n_rows BIGINT, "
    "column_names ARRAY<STRING>, body STRING, staging_folder STRING, failure STRING"
)
ANNOUNCEMENT_COLUMNS = [
    "target_table",
    "location",
    "source",
    "message_id",
    "etag",
    "principal",
    "n_rows",
    "column_names",
]


@dataclass(frozen=True)
class IngestOptions:
    """Options for handling target tables, staging data and source objects.

    ``keep_staging`` retains each staged Parquet copy and its table for debugging. ``delete_source`` deletes an
    object once its table is published. With ``overwrite``, a later upload replaces a table instead of failing.
    ``strict`` raises on a rejected message instead of quarantining it.
    """

    layout: Layout = Layout()
    keep_staging: bool = True
    delete_source: bool = False
    overwrite: bool = False
    strict: bool = False


class Ingest(OrderedConsumer):
    """Publishes notified files as catalog tables named after their paths.

    One row per message is appended to ``ledger`` after the batch's tables are published. Its ``status`` is a
    rejection reason, ``missing``, ``bad_csv``, ``exists``, ``superseded`` or ``loaded``. If the catalog rejects
    the table, the status is ``failed`` and ``failure`` holds the error. ``folder`` and ``staging_folder`` hold
    the data locations.
    """

    def __init__(
        self,
        lake: Lake,
        store: ObjectStore,
        options: IngestOptions = IngestOptions(),
        name: str = "ingest",
    ) -> None:
        super().__init__(lake, name)
        self.options = options
        self.store = lake.private_copy(store)
        self.ledger = BatchLog(
            lake.spark, self.state_path("ledger"), LEDGER_SCHEMA, COMPACTION_FACTOR
        )

    def loaded(self) -> DataFrame:
        """Return the ledger rows for messages whose file was published."""
        return self.ledger.read().where("status = 'loaded'")

    def tables(self) -> DataFrame:
        """Return each published table's ``name`` with the ledger row of its latest load."""
        latest_df = get_latest_per_key(
            self.loaded(), ["target_table"], F.col("message_id")
        )
        return checkpoint(latest_df.withColumn("name", F.col("target_table")))

    def quarantine(self) -> DataFrame:
        """Return rejected messages with their body and failed loads with their source, each with a reason."""
        failed_df = self.ledger.read().where("status NOT IN ('loaded', 'superseded')")
        detail_columns = "source", "target_table", "body", "failure"
        return failed_df.selectExpr(
            "message_id", "received_at", "status AS reason", *detail_columns
        )

    def announcer(self) -> ArchiveConsumer:
        """Create a ledger consumer that emits one message per published table once it is readable."""
        loaded_df = (
            self.ledger.stream()
            .where("status = 'loaded'")
            .select(*ANNOUNCEMENT_COLUMNS)
        )
        return ArchiveConsumer(
            self.lake,
            f"{self.name}-announcer",
            loaded_df.withColumn("body", F.to_json(F.struct(*ANNOUNCEMENT_COLUMNS))),
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if not self.ledger.has(batch_id):
            self.ledger.append(
                self._load(self._attempts(batch, batch_id), batch_id), batch_id
            )
        if self.options.delete_source:
            self.store.delete(
                self.ledger.read_batch(batch_id).where("status = 'loaded'")
            )

    def _attempts(self, batch: DataFrame, batch_id: int) -> MaterializedFrame:
        """Return the batch's messages that are not yet in the ledger, each routed as a load attempt or rejected."""
        decoded_df = notifications.decode(batch).selectExpr(
            "message_id",
            "received_at",
            "status",
            "`user`",
            *ROUTING_FIELDS,
            "IF(status = 'ok', NULL, body) AS body",
        )
        is_ok = F.col("status") == "ok"
        is_upload = notifications.is_upload()
        routing_columns = {
            "bucket_name": F.col("bucket"),
            "object_key": F.col("src_file_path"),
            "slot": self._slot(),
        } | {
            name: F.col(name)
            for name in (
                "source",
                "dataset",
                "target_table",
                "location",
                "staging_table",
                "staging_folder",
            )
        }
        attempts = pin(
            route_uploads(decoded_df.distinct(), self.options.layout).select(
                "message_id",
                "received_at",
                "status",
                "body",
                F.col("message_id").alias("load_no"),
                F.lit(self.options.delete_source).alias("deletes"),
                F.when(is_upload, F.col("user")).alias("principal"),
                F.when(is_upload, F.col("etag")).alias("etag"),
                *(
                    F.when(is_ok, value).alias(name)
                    for name, value in routing_columns.items()
                ),
            )
        )
        if self.options.strict:
            notifications.raise_on_rejection(attempts.rows)
        return self._unrecorded(attempts, batch_id) if batch_id else attempts

    def _unrecorded(
        self, messages: MaterializedFrame, batch_id: int
    ) -> MaterializedFrame:
        """Deduplicate against earlier batches. IDs mostly increase, so the lower bound prunes most of the ledger scan."""
        min_message_id = messages.rows.agg(F.min("message_id")).first()[0]
        recent_df = self.ledger.read_before(batch_id).where(
            F.col("message_id") >= min_message_id
        )
        return pin(anti_join_history(messages, recent_df, "message_id"))

    def _load(self, messages: MaterializedFrame, batch_id: int) -> DataFrame:
        """Publish the attempts selected by conflict resolution and return ledger rows for all attempts."""
        sources = loads.LoadSources(
            self.store, messages.where("status = 'ok'"), self._verdicts(batch_id)
        )
        attempts_df = sources.attach(messages.rows)
        selected_df = messages.rows.join(
            self._winners(attempts_df, batch_id).select("load_no", "object_id"),
            "load_no",
        )
        results = self._publish(*sources.read(selected_df))

        published = results.where("refusal IS NULL")
        if self.options.overwrite:
            outcomes_df = loads.with_outcome(
                attempts_df, published, beaten="superseded"
            )
        else:
            outcomes_df = loads.with_outcome(
                attempts_df, published, any_deletes=self.options.delete_source
            )
        details = results.select(
            "load_no", "folder", "staging_folder", "n_rows", "column_names"
        )
        return lookup_join(
            loads.propagate_rejections(outcomes_df, results).drop("staging_folder"),
            details,
            "load_no",
            "left",
        )

    def _verdicts(self, batch_id: int) -> DataFrame | None:
        """Return the validation results for objects checked in earlier batches, or None for the first batch."""
        if batch_id == 0:
            return None
        return self.ledger.read_before(batch_id).selectExpr(
            "object_id", "status <> 'bad_csv' AS is_sound"
        )

    def _winners(self, attempts_df: DataFrame, batch_id: int) -> DataFrame:
        """Select the load attempts to run, given what earlier batches have published."""
        previous_loads_df = self.ledger.read_before(batch_id).where("status = 'loaded'")
        occupied_slots_df = previous_loads_df.selectExpr(
            "slot", "message_id AS load_no"
        )
        if self.options.overwrite:
            return loads.resolve_last_wins(attempts_df, occupied_slots_df)
        if self.options.delete_source:
            return loads.resolve_first_wins_with_deletes(
                attempts_df, occupied_slots_df
            ).rows
        return loads.resolve_first_wins(attempts_df, occupied_slots_df)

    def _slot(self) -> Column:
        """Return the conflict key, which identifies a target that only one load can occupy."""
        return F.col("target_table")

    def _publish(self, records_df: DataFrame, files_df: DataFrame) -> MaterializedFrame:
        """Publish the routed, typed files and return per-file results in the format of ``StagedLoader.load``."""
        load_plan_df = files_df.withColumns(
            {"keep_staging": F.lit(self.options.keep_staging), "publishes": F.lit(True)}
        )
        return StagedLoader(self.lake, self.name, self.options.overwrite).load(
            records_df, load_plan_df
        )


class VersionedIngest(Ingest):
    """Publishes each delivery of a table as a new version, named after its delivery folder.

    Versions are not registered in the catalog, since their number grows with the uploads and each would need its
    own DDL statement. All are written in one job and indexed by the ledger: a version is published once the ledger
    lists it.
    """

    def __init__(
        self,
        lake: Lake,
        store: ObjectStore,
        shared_bucket: bool = False,
        name: str = "versions",
    ) -> None:
        layout = Layout(version_from_folder=True, shared_bucket=shared_bucket)
        super().__init__(lake, store, IngestOptions(layout, keep_staging=False), name)

    def versions(self) -> DataFrame:
        """Return the ledger rows of published versions, with their ``dataset``, ``table_name`` and ``version``."""
        slot_parts = enumerate(["dataset", "table_name", "version"], 1)
        return self.loaded().selectExpr(
            "*", *(f"split_part(slot, '/', {n}) AS {name}" for n, name in slot_parts)
        )

    def read_version(
        self, dataset: str, table_name: str, version: str | None = None
    ) -> DataFrame:
        """Read one version of a table with its own schema. Defaults to the most recently published version."""
        versions_df = self.versions().where(
            F.col("slot").startswith(f"{dataset}/{table_name}/".lower())
        )
        if version is not None:
            versions_df = versions_df.where(F.col("version") == version)
        latest_row = versions_df.orderBy(F.desc("message_id")).first()
        if latest_row is None:
            raise KeyError(f"No such version of {dataset}.{table_name}: {version}")
        return self.lake.spark.read.parquet(self.lake.path(latest_row.folder))

    def _slot(self) -> Column:
        return paths.join("dataset", F.lower("filename"), "version")

    def _publish(self, records_df: DataFrame, files_df: DataFrame) -> MaterializedFrame:
        output_dir = F.concat(
            paths.to_storage_path_column("location"),
            F.lit(f"/data-{unique_token()}-"),
            "load_no",
        )
        written_df = write_typed_files(
            self.lake, records_df, files_df.withColumn("folders", F.array(output_dir))
        ).rows
        null_columns = dict.fromkeys(
            ["refusal", "failure", "staging_folder"], F.lit(None).cast("string")
        )
        return pin(
            written_df.withColumns(
                {
                    "folder": F.col("folders")[0],
                    "n_rows": F.col("n_records"),
                    **null_columns,
                }
            )
        )
