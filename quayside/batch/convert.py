"""Bulk-convert stored CSV files to Parquet without relying on notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import settings
from quayside.functions import paths
from quayside.operators.csv_files import DIALECT_COLUMNS
from quayside.operators.inference import infer_types
from quayside.operators.joins import lookup_join
from quayside.operators.pinning import MaterializedFrame, pin
from quayside.sinks.lake import Lake, validate_location
from quayside.sinks.typed_files import describe_typed_files, write_typed_files
from quayside.sources.store import ADDRESS_COLUMNS, ObjectStore
from quayside.storage import unique_token

ROWS_PER_COMPACTED_FILE = 1_000_000


def _convert(lake: Lake, records: DataFrame, destination: str) -> MaterializedFrame:
    run_dir = (
        f"{paths.to_storage_path(validate_location(destination))}/run-{unique_token()}"
    )
    folder = F.concat(F.lit(f"{run_dir}/object-"), "object_id")
    files = infer_types(records).select(
        *DIALECT_COLUMNS,
        "column_names",
        "column_types",
        folder.alias("folder"),
        F.array(folder).alias("folders"),
    )
    return write_typed_files(lake, records, files).select("object_id", "folder")


def convert_records(lake: Lake, records: DataFrame, destination: str) -> DataFrame:
    """Write each valid file in ``records`` as typed Parquet to a new folder under ``destination``.

    Returns one row per file with its ``object_id`` and ``folder``, plus the ``n_rows``, ``n_nulls`` and
    ``column_types`` read back from the output.
    """
    return describe_typed_files(lake, _convert(lake, records, destination).rows)


def convert_objects(
    lake: Lake, store: ObjectStore, objects: DataFrame, destination: str
) -> DataFrame:
    """Convert the listed objects as in :func:`convert_records` and report a ``status`` for each.

    The status is ``converted`` on success, or ``not_csv``, ``bad_path`` or ``bad_csv`` if nothing was written.
    """
    rejection_reason = F.when(
        ~F.col("object_key").rlike(r"(?i)\.csv\z"), "not_csv"
    ).when(~paths.has_valid_folders("object_key"), "bad_path")
    checked = pin(
        objects.select("object_id", *ADDRESS_COLUMNS, rejection_reason.alias("refusal"))
    )
    converted = _convert(
        lake,
        lake.private_copy(store).records(checked.where("refusal IS NULL")),
        destination,
    )
    status = F.expr("coalesce(refusal, IF(folder IS NULL, 'bad_csv', 'converted'))")
    outcomes = checked.rows.join(converted.join_side, "object_id", "left").withColumn(
        "status", status
    )
    return describe_typed_files(lake, outcomes.drop("refusal"))


def compact(
    lake: Lake,
    df: DataFrame,
    name: str,
    partition: str,
    rows_per_file: int = ROWS_PER_COMPACTED_FILE,
) -> DataFrame:
    """Publish ``df`` as a table partitioned by the ``partition`` column, in as few size-bounded files as possible.

    Small partitions are written as a single file; large ones are split across tasks that write one file each.
    """
    keyed_df = df.withColumn("_partition", F.struct(partition))
    file_counts = keyed_df.groupBy("_partition").agg(
        F.ceil(F.count("*") / rows_per_file).alias("_n_files")
    )
    salt = F.pmod(F.xxhash64(*df.columns), "_n_files")
    salted_df = lookup_join(keyed_df, file_counts, "_partition").repartition(
        settings.get_parallelism(lake.spark), partition, salt
    )
    return lake.replace(salted_df.select(*df.columns), name, partition_by=[partition])
