"""Atomic publishing of DataFrames as catalog tables.

Data is written to a new directory under the table's location. A small commit record referencing that directory
is written next, and only then is the catalog updated. A directory without a commit record is an uncommitted
write and is never read. The commit records alone are enough to rebuild a lost catalog.
Assumes a single writer per table.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.errors import (
    AnalysisException,
    IllegalArgumentException,
    UnsupportedOperationException,
)
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quayside import settings
from quayside.functions.paths import FOLDERS_PATTERN, to_storage_path
from quayside.operators.column_types import normalise_types
from quayside.operators.declared import validate_column_names
from quayside.operators.pinning import checkpoint
from quayside.operators.routing import STAGING_BUCKET, STAGING_NAMESPACE
from quayside.sinks.parquet_parts import ROWS_PER_GROUP
from quayside.sinks.per_table import for_each_table
from quayside.sources.store import ObjectStore, CopyOnWriteStore
from quayside.sources.tables import escape_glob
from quayside.storage import Storage, unique_token

logger = logging.getLogger(__name__)

FILE_FORMATS = ("parquet", "orc")
PARQUET_OPTIONS = {
    "compression": "snappy",
    "parquet.block.row.count.limit": str(ROWS_PER_GROUP),
}

# Dataset names cannot contain hyphens, so these directories never collide with a dataset's bucket.
_COMMIT_RECORDS_DIR = "table-receipts"
_JOB_STATE_DIR = "job-state"
_NAMESPACES_DIR = f"{_JOB_STATE_DIR}/namespaces"
_IN_PROGRESS_DIR = f"{STAGING_BUCKET}/in-progress"

_COMMIT_RECORD_SCHEMA = (
    "name STRING, generation BIGINT, location STRING, folder STRING, columns STRING, "
    "partition_by ARRAY<STRING>, properties MAP<STRING, STRING>, provider STRING"
)
_TABLE_NAME_PATTERN = r"[A-Za-z](?:[A-Za-z0-9_]*[A-Za-z0-9])?\.[A-Za-z0-9][A-Za-z0-9_]*"
_NON_RETRYABLE_ERRORS = (
    AnalysisException,
    IllegalArgumentException,
    UnsupportedOperationException,
    ValueError,
)
# Spark raises the same exception types if the metastore is unreachable or a concurrent job dropped the namespace.
_TRANSIENT_ERROR_PATTERN = re.compile(
    r"(TTransport|Connect|SocketTimeout)Exception|Unable to instantiate|SCHEMA_NOT_FOUND"
)


class TableExistsError(Exception):
    """Raised when a table name is already in use."""


@dataclass(frozen=True)
class CommitRecord:
    """Metadata marking one generation of a table as committed. Paths are relative to the lake root."""

    name: str
    generation: int
    location: str
    folder: str
    columns: str
    partition_by: list[str]
    properties: dict[str, str]
    provider: str | None = None


@dataclass(frozen=True)
class ParquetFolder:
    """Complete Parquet files written by this run, which can be moved into a table instead of copied."""

    path: str
    columns: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the files as a DataFrame."""
        return spark.read.schema(self.columns).parquet(escape_glob(self.path))


def get_non_retryable_reason(error: Exception) -> str | None:
    """Return the first line of a non-retryable error's message, or None if the error may be transient."""
    if isinstance(error, _NON_RETRYABLE_ERRORS) and not _TRANSIENT_ERROR_PATTERN.search(
        str(error)
    ):
        return str(error).strip().partition("\n")[0]
    return None


def validate_table_name(name: str) -> str:
    """Return a ``<namespace>.<table>`` name in lower case. Raises ValueError if the name is invalid."""
    if not re.fullmatch(_TABLE_NAME_PATTERN, name):
        raise ValueError(f"Not a valid <namespace>.<table> name: {name!r}")
    return name.lower()


def validate_location(location: str) -> str:
    """Return the location if all its path segments are safe. Raises ValueError otherwise."""
    if not re.fullmatch(FOLDERS_PATTERN, location):
        raise ValueError(f"Not a valid location: {location!r}")
    return location


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Lake:
    """Tables under one root directory, where each top-level directory acts as a bucket.

    ``prefix`` is prepended to every namespace so that multiple lakes can share a Spark catalog. ``provider``
    is one of ``FILE_FORMATS``; use ``catalog_lake.open_lake`` for other catalogs and formats.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        provider: str = "parquet",
    ) -> None:
        self.spark = spark
        self.storage = Storage(spark)
        self.root = self.storage.qualified(root).rstrip("/")
        self.prefix = prefix
        self.provider = provider
        self.staging = self

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the shared checkpoint directory, with a unique namespace prefix."""
        token = unique_token()
        return cls(
            spark, f"{settings.get_shared_dir(spark)}/lake-{token}", f"lake{token}_"
        )

    @classmethod
    def of_session(cls, spark: SparkSession) -> Lake:
        """Return the lake configured by ``spark.quayside.lake``, or a scratch lake if that is unset."""
        root = spark.conf.get(settings.LAKE_ROOT_CONF, None)
        return cls(spark, root) if root else cls.scratch(spark)

    def path(self, location: str) -> str:
        """Resolve a lake-relative location to a full path."""
        return f"{self.root}/{to_storage_path(location)}"

    def location_of(self, path: str) -> str:
        """Convert a full path inside the lake to a lake-relative location."""
        return path.removeprefix(f"{self.root}/")

    def state_path(self, job_name: str, state_name: str) -> str:
        """Return the path for state that a job persists between runs, such as a streaming checkpoint."""
        return self.path(f"{_JOB_STATE_DIR}/{job_name}/{state_name}")

    def private_copy(self, store: ObjectStore) -> CopyOnWriteStore:
        """Return a copy-on-write view of the store that hides source files deleted by any job in this lake."""
        return CopyOnWriteStore(self.spark, store, self.state_path("store", "deleted"))

    def sql_name(self, name: str) -> str:
        """Return the table's quoted SQL identifier."""
        namespace, table = validate_table_name(name).split(".")
        return f"{self._sql_namespace(namespace)}.`{table}`"

    def view_name(self, name: str) -> str:
        """Return the name of the temporary view that :meth:`mount_rows` creates."""
        return self.prefix + validate_table_name(name).replace(".", "__")

    def in_catalog(self, name: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.sql_name(name))

    def table(self, name: str) -> DataFrame:
        """Read a table by name, first repairing its catalog entry if that is missing or stale."""
        record = self.receipt(name)
        if record is None and self.spark.catalog.tableExists(self.view_name(name)):
            return self.spark.table(self.view_name(name))
        if record and not self._is_registered(record):
            self.register(record)
        return self.spark.table(self.sql_name(name))

    def format_of(self, name: str) -> str:
        """Return the table's format as reported by the catalog, in lower case."""
        details = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.sql_name(name)}"
        ).collect()
        return {row.col_name: row.data_type for row in details}["Provider"].lower()

    def publish(
        self,
        rows: DataFrame | ParquetFolder,
        name: str,
        location: str | None = None,
        *,
        partition_by: Sequence[str] = (),
        properties: Mapping[str, str] | None = None,
        any_ending: bool = False,
    ) -> DataFrame:
        """Write the rows to a new table and return it. Raises TableExistsError if the table already exists.

        The location defaults to ``<namespace>/<table>``. A trailing ``_`` usually indicates a missing suffix, so such
        names are rejected unless ``any_ending`` is set.
        """
        if name.endswith("_") and not any_ending:
            raise ValueError(f"The table name {name!r} ends in an underscore.")
        if self.receipt(name) or self.in_catalog(name):
            raise TableExistsError(name)
        return self._write(rows, name, 1, location, partition_by, properties)

    def replace(
        self,
        rows: DataFrame | ParquetFolder,
        name: str,
        location: str | None = None,
        *,
        partition_by: Sequence[str] = (),
        properties: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Create the table or overwrite its data and schema, and return it.

        The previous generation stays readable until the new one is committed, so ``rows`` may be derived from it.
        Its data is then deleted if this run wrote it; otherwise :meth:`superseded` lists it.
        """
        previous = self.receipt(name)
        if previous is None:
            return self.publish(
                rows, name, location, partition_by=partition_by, properties=properties
            )
        df = self._write(
            rows,
            name,
            previous.generation + 1,
            location or previous.location,
            partition_by,
            properties,
        )
        self._retire(previous)
        return df

    def append(self, rows: DataFrame, name: str) -> None:
        """Append rows to a published table, matching columns by name."""
        rows.select(*self.table(name).columns).write.options(
            **PARQUET_OPTIONS
        ).insertInto(self.sql_name(name))
        self.spark.catalog.refreshTable(self.sql_name(name))

    def export(self, name: str, target_table: str, provider: str) -> None:
        """Copy a table to a new table in any configured catalog, for example to use a format with snapshots.

        ``provider`` is the table format, such as ``iceberg`` or ``delta``. Its connector must be installed.
        """
        normalise_types(self.table(name)).writeTo(target_table).using(provider).create()

    def mount(
        self,
        name: str,
        path: str,
        schema_ddl: str | None = None,
        data_source: str = "parquet",
    ) -> None:
        """Register existing files as an external table, replacing any previous mount with the same name.

        Without ``schema_ddl``, the schema is inferred from the file footers.
        Raises TableExistsError if the name belongs to a published table.
        """
        if self.receipt(name):
            raise TableExistsError(name)
        self.unmount(name)
        self._create_namespace(
            validate_table_name(name).split(".")[0],
            f"{_NAMESPACES_DIR}/{unique_token()}",
        )
        self._create_table(name, self.storage.qualified(path), schema_ddl, data_source)

    def mount_csv(
        self, name: str, path: str, columns: Sequence[str], delimiter: str = ","
    ) -> None:
        """:meth:`mount` a CSV directory with string ``columns`` matched by position, skipping each file's header.

        The table uses Spark's built-in CSV reader. Files are not splittable, since quoted fields may span lines.
        """
        validate_column_names(columns)
        options = f"""header true, multiLine true, escape '"', sep {_quote_sql_string(delimiter)}"""
        self.mount(
            name,
            path,
            ", ".join(f"`{column}` STRING" for column in columns),
            f"csv OPTIONS ({options})",
        )

    def mount_rows(self, name: str, rows: DataFrame) -> None:
        """Register the rows as the temporary view :meth:`view_name`, until unmounted or the session ends."""
        if self.receipt(name):
            raise TableExistsError(name)
        rows.createOrReplaceTempView(self.view_name(name))

    def unmount(self, name: str) -> None:
        """Drop an external table or temporary view without deleting its files.

        Raises TableExistsError for a managed table, since dropping it would delete its data.
        """
        self.spark.catalog.dropTempView(self.view_name(name))
        if not self.in_catalog(name):
            return
        if self.spark.catalog.getTable(self.sql_name(name)).tableType != "EXTERNAL":
            raise TableExistsError(name)
        self.spark.sql(f"DROP TABLE {self.sql_name(name)}")

    def drop_namespace_if_empty(self, namespace: str) -> None:
        """Drop a namespace if it has no tables and was created by :meth:`mount`, in this run or an earlier one."""
        sql_name = self._sql_namespace(namespace)
        if not self.spark.catalog.databaseExists(sql_name) or self._tables_in(
            namespace
        ):
            return
        if (
            f"/{_NAMESPACES_DIR}/"
            in self.spark.catalog.getDatabase(sql_name).locationUri
        ):
            # Spark deletes a namespace's directory on drop, so point it at a throwaway directory first.
            temp_location = _quote_sql_string(
                self.storage.new_folder(self.path(_NAMESPACES_DIR), "dropped")
            )
            self.spark.sql(f"ALTER NAMESPACE {sql_name} SET LOCATION {temp_location}")
            self.spark.sql(f"DROP NAMESPACE {sql_name}")

    def new_staging_workspace(self, job_name: str) -> str:
        """Return a new staging directory for a job's conversions. :meth:`pending_staging` lists it while it exists."""
        return self.storage.new_folder(self.path(_IN_PROGRESS_DIR), job_name)

    def pending_staging(self) -> list[str]:
        """List the staging directories of running or killed loads, for the storage owner to purge."""
        return [
            f"{_IN_PROGRESS_DIR}/{name}"
            for name in self.storage.names(self.path(_IN_PROGRESS_DIR))
        ]

    def unmount_pending_staging(self, job_name: str) -> None:
        """Drop orphaned staging tables left in the catalog by killed runs of a job."""
        job_dirs = [
            folder
            for folder in self.pending_staging()
            if folder.rpartition("-")[0] == f"{_IN_PROGRESS_DIR}/{job_name}"
        ]
        staging = self.staging
        job_paths = tuple(map(self.path, job_dirs))
        if job_paths and self.spark.catalog.databaseExists(
            staging._sql_namespace(STAGING_NAMESPACE)
        ):
            for name in staging._tables_in(STAGING_NAMESPACE):
                if (
                    self.spark.catalog.getTable(staging.sql_name(name)).description
                    or ""
                ).startswith(job_paths):
                    staging.unmount(name)

    def receipt(self, name: str) -> CommitRecord | None:
        """Return the table's latest commit record, or None if the table has not been published."""
        folder = self._receipt_folder(name)
        files = [file for file in self.storage.names(folder) if file.endswith(".json")]
        return (
            CommitRecord(**json.loads(self.storage.read_text(f"{folder}/{files[-1]}")))
            if files
            else None
        )

    def receipts(self) -> DataFrame:
        """Return the latest commit record of each published table, one row per table."""
        latest_record = F.max_by(F.struct("*"), "generation").alias("current")
        return (
            self._all_receipts().groupBy("name").agg(latest_record).select("current.*")
        )

    def superseded(self) -> DataFrame:
        """Return the ``name`` and ``folder`` of every replaced generation, for the storage owner to purge."""
        latest_df = self.receipts().select("name", "generation")
        return (
            self._all_receipts()
            .join(latest_df, ["name", "generation"], "anti")
            .select("name", "folder")
        )

    def recover(self) -> DataFrame:
        """Re-register every published table in the catalog from storage alone, and return their commit records.

        Tables that fail with a non-retryable error are logged and skipped.
        """
        records_df = checkpoint(self.receipts())
        failed_tables = []

        def restore_table(row: Row) -> None:
            try:
                self.register(CommitRecord(**row.asDict()))
            except Exception as error:
                if (reason := get_non_retryable_reason(error)) is None:
                    raise
                logger.warning("Could not restore %s: %s", row.name, reason)
                failed_tables.append(row.name)

        for_each_table(records_df, restore_table)
        return records_df.where(~F.col("name").isin(failed_tables))

    def register(self, record: CommitRecord) -> None:
        """Point the catalog at the commit record's data, creating the namespace and table as needed."""
        self._create_namespace_of(record)
        self.unmount(record.name)
        provider = record.provider or "parquet"
        self._create_table(
            record.name,
            self.path(record.folder),
            record.columns,
            provider,
            record.partition_by,
        )

    def _sql_namespace(self, namespace: str) -> str:
        return f"`{self.prefix}{namespace}`"

    def _tables_in(self, namespace: str) -> list[str]:
        tables = self.spark.sql(
            f"SHOW TABLES IN {self._sql_namespace(namespace)}"
        ).collect()
        return [
            f"{namespace}.{table.tableName}"
            for table in tables
            if not table.isTemporary
        ]

    def _is_registered(self, record: CommitRecord) -> bool:
        if not self.in_catalog(record.name):
            return False
        return self.spark.catalog.getTable(
            self.sql_name(record.name)
        ).description == self.path(record.folder)

    def _write(
        self,
        rows: DataFrame | ParquetFolder,
        name: str,
        generation: int,
        location: str | None,
        partition_by: Sequence[str],
        properties: Mapping[str, str] | None,
    ) -> DataFrame:
        name = validate_table_name(name)
        location = validate_location(location or name.replace(".", "/"))
        record = CommitRecord(
            name=name,
            generation=generation,
            location=location,
            folder=self.location_of(
                self.storage.new_folder(self.path(location), "data")
            ),
            columns=(
                rows.columns
                if isinstance(rows, ParquetFolder)
                else rows.schema.toNullable().toDDL()
            ),
            partition_by=list(partition_by),
            properties=dict(properties or {}),
            provider=self.provider,
        )
        self._create_namespace_of(record)
        self._commit(rows, record)
        return self.spark.table(self.sql_name(name))

    def _commit(self, rows: DataFrame | ParquetFolder, record: CommitRecord) -> None:
        """Write the rows to the commit record's data directory and commit them atomically, or roll back."""
        folder = self.path(record.folder)
        try:
            self._fill(folder, rows, record.partition_by)
        except Exception:
            self.storage.discard(folder)
            raise
        if not self._store_receipt(record):
            self.storage.discard(folder)
            raise TableExistsError(record.name)
        try:
            self.register(record)
        except Exception as error:
            # Keep the commit record after a transient error, so the next table access completes the catalog update.
            if get_non_retryable_reason(error):
                self.storage.discard(self._receipt_file(record))
                self.storage.discard(folder)
            raise

    def _fill(
        self, folder: str, rows: DataFrame | ParquetFolder, partition_by: list[str]
    ) -> None:
        if isinstance(rows, ParquetFolder):
            if self.provider == "parquet" and not partition_by:
                self.storage.move_if_free(rows.path, folder)
                return
            rows = rows.read(self.spark)
        rows.write.save(
            folder, self.provider, partitionBy=partition_by or None, **PARQUET_OPTIONS
        )

    def _retire(self, record: CommitRecord) -> None:
        """Delete the data of a replaced generation, if this run wrote it."""
        self.storage.discard(self.path(record.folder))

    def _store_receipt(self, record: CommitRecord) -> bool:
        return self.storage.create_text(
            self._receipt_file(record), json.dumps(asdict(record))
        )

    def _create_namespace_of(self, record: CommitRecord) -> None:
        namespace = record.name.split(".")[0]
        bucket = record.location.split("/")[0]
        self._create_namespace(
            namespace, bucket if bucket == namespace else f"{bucket}/{namespace}"
        )

    def _create_namespace(self, namespace: str, location: str) -> None:
        if not self.spark.catalog.databaseExists(self._sql_namespace(namespace)):
            path = _quote_sql_string(self.path(location))
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {self._sql_namespace(namespace)} LOCATION {path}"
            )

    def _create_table(
        self,
        name: str,
        path: str,
        schema_ddl: str | None,
        data_source: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        table = self.sql_name(name)
        column_list = f"({schema_ddl})" if schema_ddl else ""
        partition_clause = (
            f"PARTITIONED BY (`{'`, `'.join(partition_by)}`)" if partition_by else ""
        )
        # Repeat the location in the table comment, the only field that every catalog returns verbatim.
        location_clause = (
            f"LOCATION {_quote_sql_string(path)} COMMENT {_quote_sql_string(path)}"
        )
        self.spark.sql(
            f"CREATE TABLE {table} {column_list} USING {data_source} {partition_clause} {location_clause}"
        )
        if partition_by:
            self.spark.catalog.recoverPartitions(table)

    def _receipt_folder(self, name: str) -> str:
        return self.path(
            f"{_COMMIT_RECORDS_DIR}/{validate_table_name(name).replace('.', '/')}"
        )

    def _receipt_file(self, record: CommitRecord) -> str:
        return f"{self._receipt_folder(record.name)}/{record.generation:012d}.json"

    def _all_receipts(self) -> DataFrame:
        self.storage.make_folder(self.path(_COMMIT_RECORDS_DIR))
        return (
            self.spark.read.schema(_COMMIT_RECORD_SCHEMA)
            .option("recursiveFileLookup", True)
            .json(self.path(_COMMIT_RECORDS_DIR))
        )
