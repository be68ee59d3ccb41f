"""Staged loading: convert CSV files to typed Parquet, mount each as a staging table and publish it."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from itertools import count
from threading import Lock

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quayside.operators.pinning import MaterializedFrame, materialize_literal
from quayside.operators.routing import STAGING_NAMESPACE
from quayside.sinks.lake import (
    Lake,
    ParquetFolder,
    TableExistsError,
    get_non_retryable_reason,
)
from quayside.sinks.per_table import for_each_table
from quayside.sinks.typed_files import write_typed_files

logger = logging.getLogger(__name__)

RESULT_SCHEMA = (
    "load_no BIGINT, slot STRING, object_id BIGINT, deletes BOOLEAN, refusal STRING, failure STRING, folder STRING, "
    "staging_folder STRING, n_rows BIGINT, column_names ARRAY<STRING>"
)

# Marker file stored with a retained staging copy to identify the load that created it.
_OWNER_FILE = "_load.json"


def _run_cleanup_safely(cleanup: Callable[[str], object], resource: str) -> None:
    """Run a cleanup step, logging any exception so that it cannot mask the result of the load."""
    try:
        cleanup(resource)
    except Exception:
        logger.exception("Could not clean up %s", resource)


class StagedLoader:
    """Loads one batch of files into the tables of a lake on behalf of a job."""

    def __init__(self, lake: Lake, job: str, overwrite: bool = False) -> None:
        self._lake = lake
        self._job = job
        self._write = lake.replace if overwrite else lake.publish
        self._staging_tables: set[str] = set()
        self._naming = Lock()

    def load(self, records: DataFrame, loads: DataFrame) -> MaterializedFrame:
        """Run the loads and return one ``RESULT_SCHEMA`` row for each.

        ``loads`` contains rows from ``infer_schemas`` plus ``load_no``, ``slot``, ``deletes``, ``target_table``,
        ``location``, ``staging_table``, ``staging_folder``, ``keep_staging`` and ``publishes``. All files are
        converted in one job, and Parquet tables reuse the converted files without rewriting them.

        A non-retryable error does not stop other loads. It sets ``refusal`` to ``exists``, or to ``failed`` with
        the reason in ``failure``. Any other error is raised. A load already published by an interrupted run is
        treated as successful.
        """
        lake, results = self._lake, []
        _run_cleanup_safely(lake.unmount_pending_staging, self._job)
        workspace = lake.new_staging_workspace(self._job)
        try:
            folder_sql = f"concat('{lake.location_of(workspace)}/', load_no)"
            folders_col = F.expr(
                f"array_compact(array({folder_sql}, IF(keep_staging, {folder_sql} || '-kept', NULL)))"
            )
            converted_loads = write_typed_files(
                lake, records, loads.withColumn("folders", folders_col)
            )
            for_each_table(
                converted_loads.rows, lambda load: results.append(self._load_one(load))
            )
        finally:
            _run_cleanup_safely(lake.storage.discard, workspace)
            _run_cleanup_safely(lake.staging.drop_namespace_if_empty, STAGING_NAMESPACE)
        return materialize_literal(records.sparkSession, results, RESULT_SCHEMA)

    def _load_one(self, load: Row) -> dict:
        lake = self._lake
        load_properties = {"job": self._job, "load_no": str(load.load_no)}
        result = {
            name: load[name] for name in ("load_no", "slot", "object_id", "deletes")
        }
        schema_ddl = ", ".join(
            f"`{name}` {dtype}"
            for name, dtype in zip(load.column_names, load.column_types)
        )
        parquet_folder = ParquetFolder(lake.path(load.folders[0]), schema_ddl)
        staging_table = None
        try:
            staging_table, result["staging_folder"] = self._stage(
                load, parquet_folder, json.dumps(load_properties)
            )
            receipt = lake.receipt(load.target_table)
            if receipt and receipt.properties == load_properties:
                lake.register(receipt)
            elif load.publishes:
                self._write(
                    parquet_folder,
                    load.target_table,
                    load.location,
                    properties=load_properties,
                )
            else:
                return result | {"refusal": "exists"}
        except TableExistsError:
            return result | {"refusal": "exists"}
        except Exception as error:
            if (reason := get_non_retryable_reason(error)) is None:
                raise
            return result | {"refusal": "failed", "failure": reason}
        finally:
            if staging_table and not load.keep_staging:
                _run_cleanup_safely(lake.staging.unmount, staging_table)
        folder = lake.receipt(load.target_table).folder
        return result | {
            "folder": folder,
            "n_rows": load.n_records,
            "column_names": load.column_names,
        }

    def _stage(
        self, load: Row, parquet_folder: ParquetFolder, owner: str
    ) -> tuple[str, str | None]:
        """Register a converted file as a staging table. Return its name and the retained copy's location, if any.

        Load IDs are short and may collide, so a name already used by another load is suffixed with ``_2``, ``_3``
        and so on. A replayed load reuses its own copy.
        """
        lake, storage = self._lake, self._lake.storage
        with self._naming:
            for suffix in (
                f"_{attempt}" if attempt > 1 else "" for attempt in count(1)
            ):
                table, folder = load.staging_table + suffix, lake.path(
                    load.staging_folder + suffix
                )
                if table not in self._staging_tables and self._is_free(folder, owner):
                    self._staging_tables.add(table)
                    break
        if not load.keep_staging:
            lake.staging.mount(table, parquet_folder.path, parquet_folder.columns)
            return table, None
        copy_path = lake.path(load.folders[1])
        storage.write_text(f"{copy_path}/{_OWNER_FILE}", owner)
        storage.move_if_free(copy_path, folder)
        lake.staging.mount(table, folder, parquet_folder.columns)
        return table, lake.location_of(folder)

    def _is_free(self, folder: str, owner: str) -> bool:
        storage = self._lake.storage
        owner_file = f"{folder}/{_OWNER_FILE}"
        return (
            not storage.exists(folder)
            or storage.exists(owner_file)
            and storage.read_text(owner_file) == owner
        )
