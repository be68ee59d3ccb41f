"""A lake that delegates table creation and commits to a configured catalog, in any format the catalog supports."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from quayside.sinks.lake import (
    FILE_FORMATS,
    PARQUET_OPTIONS,
    Lake,
    ParquetFolder,
    CommitRecord,
)

SESSION_CATALOG = "spark_catalog"

_COMMIT_RECORD_PROPERTY = "quayside.receipt"


def open_lake(
    spark: SparkSession,
    root: str,
    catalog: str | None = None,
    provider: str = "parquet",
    prefix: str = "",
) -> Lake:
    """Return the lake for a catalog and table format. Plain file formats need no catalog, as ``Lake`` commits them."""
    if catalog is None and provider in FILE_FORMATS:
        return Lake(spark, root, prefix, provider)
    return CatalogLake(spark, root, prefix, provider, catalog or SESSION_CATALOG)


class CatalogLake(Lake):
    """Publishes through ``writeTo``, so formats such as Iceberg or Delta Lake provide snapshots and atomic commits.

    The commit record is stored as a table property and committed with the table; the copy in storage is used for
    listing tables. Replacing a table requires catalog support. Staging tables remain plain Parquet tables in the
    session catalog.
    """

    def __init__(
        self, spark: SparkSession, root: str, prefix: str, provider: str, catalog: str
    ) -> None:
        super().__init__(spark, root, prefix, provider)
        self.catalog = catalog
        self.staging = Lake(spark, root, prefix)

    def receipt(self, name: str) -> CommitRecord | None:
        if not self.in_catalog(name):
            return super().receipt(name)
        encoded = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.sql_name(name)}").collect()
        ).get(_COMMIT_RECORD_PROPERTY)
        return CommitRecord(**json.loads(bytes.fromhex(encoded))) if encoded else None

    def register(self, record: CommitRecord) -> None:
        """Re-register the table if it is missing from the catalog, and ensure its commit record is in storage."""
        if not self.in_catalog(record.name):
            super().register(record)
            property_sql = (
                f"'{_COMMIT_RECORD_PROPERTY}' = '{_encode_commit_record(record)}'"
            )
            self.spark.sql(
                f"ALTER TABLE {self.sql_name(record.name)} SET TBLPROPERTIES ({property_sql})"
            )
        self._store_receipt(record)

    def _sql_namespace(self, namespace: str) -> str:
        return f"`{self.catalog}`.{super()._sql_namespace(namespace)}"

    def _is_registered(self, record: CommitRecord) -> bool:
        return self.in_catalog(record.name)

    def _commit(self, rows: DataFrame | ParquetFolder, record: CommitRecord) -> None:
        folder = self.path(record.folder)
        rows = rows.read(self.spark) if isinstance(rows, ParquetFolder) else rows
        writer = (
            rows.writeTo(self.sql_name(record.name))
            .using(self.provider)
            .options(path=folder, **PARQUET_OPTIONS)
        )
        writer = writer.tableProperty("location", folder).tableProperty(
            _COMMIT_RECORD_PROPERTY, _encode_commit_record(record)
        )
        if record.partition_by:
            writer = writer.partitionedBy(*record.partition_by)
        if record.generation == 1:
            writer.create()
        else:
            writer.createOrReplace()
        self._store_receipt(record)

    def _retire(self, record: CommitRecord) -> None:
        """Leave cleanup of replaced data to the table format, whose snapshots may still reference it."""


def _encode_commit_record(record: CommitRecord) -> str:
    """Serialize the record as hex-encoded JSON, because Spark redacts property values with words such as "token"."""
    return json.dumps(asdict(record)).encode().hex()
