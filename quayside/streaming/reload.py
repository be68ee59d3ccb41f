"""Folder reload: an upload triggers a full refresh of its dataset's table from every file in the upload's folder.

Each reload overwrites the whole table, so only the last successful one in a batch needs to be written.
The type-compatibility bitmasks of a folder's files determine whether a reload will succeed. Folders are validated
newest first, in rounds of increasing size, so most folders superseded by a successful reload are never read.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from quayside.functions import names, paths, spelling
from quayside.operators import inference, notifications
from quayside.operators.csv_files import DIALECT_COLUMNS, read_headers, split_records
from quayside.operators.joins import lookup_join, full_outer_join_all
from quayside.operators.merges import get_latest_per_key
from quayside.operators.pinning import MaterializedFrame, create_literal_df, pin
from quayside.operators.routing import SHARED_BUCKET
from quayside.sinks.batch_log import BatchLog
from quayside.sinks.lake import (
    Lake,
    ParquetFolder,
    TableExistsError,
    get_non_retryable_reason,
)
from quayside.sinks.per_table import for_each_table
from quayside.sinks.typed_files import write_typed_files
from quayside.sources.store import (
    ADDRESS_COLUMNS,
    ARRIVAL_ORDER,
    ObjectStore,
    get_latest_objects,
)
from quayside.streaming.consumer import Consumer

_FOLDER = ["bucket_name", "folder"]
_FAILURE_SCHEMA = "message_id BIGINT, table_name STRING, bucket_name STRING, object_key STRING, failure STRING"
# Number of folders validated per table in the first round, and the growth factor for each subsequent round.
_WAVE = 16


def _requests(batch: DataFrame) -> DataFrame:
    """Return the latest upload of each file located in a folder, with the name of the table to rebuild."""
    return (
        notifications.decode(batch)
        .where(notifications.is_upload() & F.col("src_file_path").contains("/"))
        .groupBy(
            F.col("bucket").alias("bucket_name"),
            F.col("src_file_path").alias("object_key"),
        )
        .agg(
            F.expr("max(message_id) AS message_id"),
            F.expr("max_by(head_path, message_id) AS head_path"),
        )
        .withColumn("folder", paths.parent("object_key"))
        .withColumn(
            "table_name",
            F.lower(names.sanitise_per_character(paths.first_segment("object_key"))),
        )
        .where("table_name <> ''")
    )


def _get_latest_folders(requests: DataFrame, n_folders: int) -> DataFrame:
    """Return the ``n_folders`` most recently notified folders of each table, with a ``settled_from`` cutoff.

    The cutoff is the latest message ID of the oldest selected folder, so all of the table's requests from that ID
    onward belong to the selected folders. It is null if the table has fewer than ``n_folders`` folders.
    """
    folders_df = requests.groupBy("table_name", *_FOLDER).agg(
        F.max("message_id").alias("last_id")
    )
    table_window = Window.partitionBy("table_name")
    ranked_df = folders_df.withColumn(
        "turn", F.row_number().over(table_window.orderBy(F.desc("last_id")))
    )
    cutoff_id = F.max(F.when(F.col("turn") == n_folders, F.col("last_id"))).over(
        table_window
    )
    return ranked_df.where(F.col("turn") <= n_folders).select(
        *_FOLDER, cutoff_id.alias("settled_from")
    )


def _add_type_masks(objects_df: DataFrame, records: DataFrame) -> DataFrame:
    """Add each object's header, if any, and the per-column ``masks`` and ``sample_masks`` of well-formed files."""
    headers = inference.with_sample_end(records, read_headers(records))
    masks_df = inference.compute_column_statistics(
        split_records(records, headers, carry=["sample_end"]),
        headers,
        mask=F.bit_and("mask"),
        sample_mask=F.expr(
            f"bit_and(IF(record_no <= sample_end, mask, {spelling.ALL_TYPES_MASK}))"
        ),
    ).select(
        "object_id",
        inference.statistic_array("mask", spelling.ALL_TYPES_MASK).alias("masks"),
        inference.statistic_array("sample_mask", spelling.ALL_TYPES_MASK).alias(
            "sample_masks"
        ),
    )
    return full_outer_join_all(
        "object_id",
        objects_df,
        headers.rows.select(*DIALECT_COLUMNS, "header"),
        masks_df,
    )


def _aggregate_folder_masks(files: DataFrame) -> DataFrame:
    """Compute ``folder_masks`` for each folder whose files are all well-formed and have the same column count."""
    return (
        files.where("header_no IS NOT NULL")
        .select(*_FOLDER, F.posexplode_outer("masks"))
        .groupBy(*_FOLDER, "pos")
        .agg(F.expr("bit_and(col) AS mask"), F.expr("count(1) AS n_files"))
        .groupBy(*_FOLDER)
        .agg(
            F.expr(
                "bool_and(pos IS NOT NULL) AND min(n_files) = max(n_files) AS is_uniform"
            ),
            F.expr("sort_array(collect_list(struct(pos, mask))).mask AS folder_masks"),
        )
        .where("is_uniform")
    )


def _validate_requests(requests: DataFrame, files: MaterializedFrame) -> DataFrame:
    """Add each request's ``failure`` reason (null if valid) and its inferred ``column_names`` and ``column_types``."""
    objects_df = get_latest_objects(
        files.rows.select(
            *ADDRESS_COLUMNS, *ARRIVAL_ORDER, "header", "sample_masks", "header_no"
        )
    )
    joined_df = requests.join(objects_df, ADDRESS_COLUMNS, "left")
    compatible_bits = F.zip_with(
        "sample_masks",
        "folder_masks",
        lambda sample_mask, folder_mask: spelling.narrowest_type_bit(
            sample_mask
        ).bitwiseAND(folder_mask),
    )
    failure_reason = (
        F.when(F.isnull("object_id"), "missing")
        .when(F.isnull("header_no"), "bad_csv")
        .when(F.isnull("folder_masks"), "bad_folder")
        .when(F.array_contains(compatible_bits, 0), "bad_value")
    )
    return lookup_join(
        joined_df, files.narrowed(_aggregate_folder_masks), _FOLDER, "left"
    ).select(
        *requests.columns,
        failure_reason.alias("failure"),
        names.column_names("header", names.sanitise_per_character).alias(
            "column_names"
        ),
        F.transform("sample_masks", spelling.narrowest_type).alias("column_types"),
    )


class FolderReload(Consumer):
    """Maintains one table per dataset in ``namespace``, inferring its schema from the uploaded file's first records.

    A failed reload leaves the existing table unchanged and is logged in ``failures``. Reloads that were skipped
    because a later one succeeded are not logged.
    """

    def __init__(
        self,
        lake: Lake,
        store: ObjectStore,
        namespace: str = "reloaded",
        name: str = "reload",
    ) -> None:
        super().__init__(lake, name)
        self.store = lake.private_copy(store)
        self.namespace = namespace
        self.failures = BatchLog(
            lake.spark, self.state_path("failures"), _FAILURE_SCHEMA
        )

    def tables(self) -> DataFrame:
        """Return each table's ``name`` and ``table_name``, with its last reload's ``message_id`` and ``head_path``."""
        receipts_df = self.lake.receipts().where(
            F.col("name").startswith(f"{self.namespace}.")
        )
        return receipts_df.selectExpr(
            "name",
            "substring_index(name, '.', -1) AS table_name",
            "CAST(properties.message_id AS BIGINT) AS message_id",
            "properties.head_path AS head_path",
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        pending, n_folders = pin(_requests(batch)), _WAVE
        failures_df = create_literal_df(batch.sparkSession, [], _FAILURE_SCHEMA)
        while pending.max_rows:
            round_requests = pin(
                lookup_join(
                    pending.rows,
                    pending.narrowed(partial(_get_latest_folders, n_folders=n_folders)),
                    _FOLDER,
                )
            )
            files, records = self._files(round_requests)
            validated = pin(_validate_requests(round_requests.rows, files))
            # A valid request is eligible only if no folder left for a later round has a newer notification.
            eligible_df = validated.rows.where(
                "failure IS NULL AND (message_id >= settled_from) IS NOT FALSE"
            )
            reloads = pin(
                get_latest_per_key(eligible_df, ["table_name"], F.col("message_id"))
            )
            failed = validated.where("failure IS NOT NULL")
            failures_df = failures_df.union(failed.rows.select(failures_df.columns))
            if reloads.max_rows:
                failures_df = failures_df.union(self._rebuild(reloads, files, records))
            remaining_df = lookup_join(
                pending.rows, reloads.select("table_name"), "table_name", "anti"
            )
            pending = pin(
                lookup_join(
                    remaining_df, failed.select("message_id"), "message_id", "anti"
                )
            )
            n_folders *= _WAVE
        self.failures.append(failures_df, batch_id)

    def _files(
        self, requests: MaterializedFrame
    ) -> tuple[MaterializedFrame, DataFrame]:
        """Return all objects in the requested folders, with type masks where available, and their records."""
        listing_df = self.store.listing_near(requests.rows).select(
            *ARRIVAL_ORDER, *ADDRESS_COLUMNS
        )
        listing_df = listing_df.withColumn("folder", paths.parent("object_key"))
        folder_objects = pin(
            lookup_join(listing_df, requests.select(*_FOLDER), _FOLDER, "semi")
        )
        records = self.store.records(folder_objects)
        return pin(_add_type_masks(folder_objects.rows, records)), records

    def _rebuild(
        self, reloads: MaterializedFrame, files: MaterializedFrame, records: DataFrame
    ) -> DataFrame:
        """Cast and stage all reloaded folders in one job, replace each table, and return the rejected reloads."""
        lake, rejected = self.lake, []
        staging_dir = lake.new_staging_workspace(self.name)
        source_files_df = lookup_join(
            files.rows.where("header_no IS NOT NULL").select(
                *DIALECT_COLUMNS, *_FOLDER
            ),
            reloads,
            _FOLDER,
        )
        output_dirs = F.array(
            F.concat(F.lit(f"{lake.location_of(staging_dir)}/"), "message_id")
        )
        target_columns = {
            "folders": output_dirs,
            "target_no": F.xxhash64("message_id", "delimiter"),
        }

        def replace_table(reload: Row) -> None:
            if failure_reason := self._replace(
                reload, f"{staging_dir}/{reload.message_id}"
            ):
                rejected.append(reload.asDict() | {"failure": failure_reason})

        try:
            write_typed_files(
                lake, records, source_files_df.withColumns(target_columns)
            )
            for_each_table(reloads.rows, replace_table)
        finally:
            lake.storage.discard(staging_dir)
        return create_literal_df(records.sparkSession, rejected, _FAILURE_SCHEMA)

    def _replace(self, reload: Row, staged_path: str) -> str | None:
        """Replace the table with the staged files unless it is up to date. Return the failure reason, if any."""
        lake = self.lake
        name = f"{self.namespace}.{reload.table_name}"
        schema_ddl = ", ".join(
            f"`{column}` {data_type}"
            for column, data_type in zip(reload.column_names, reload.column_types)
        )
        location = f"{SHARED_BUCKET}/{reload.table_name}"
        properties = {
            "message_id": str(reload.message_id),
            "head_path": reload.head_path,
        }
        try:
            receipt = lake.receipt(name)
            if receipt and int(receipt.properties["message_id"]) >= reload.message_id:
                lake.register(receipt)
            else:
                lake.replace(
                    ParquetFolder(staged_path, schema_ddl),
                    name,
                    location,
                    properties=properties,
                )
        except TableExistsError:
            return "exists"
        except Exception as error:
            if (reason := get_non_retryable_reason(error)) is None:
                raise
            return reason
        return None
