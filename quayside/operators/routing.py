"""Route objects to target tables and derive their target and staging locations."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import names, paths, strict_json

DEFAULT_VERSION = "20"
DEFAULT_DATASET = "none"
SHARED_BUCKET = "working"
STAGING_BUCKET = "loading"
STAGING_PREFIX = "ingest"
STAGING_NAMESPACE = "par"
REQUEST_NAMESPACE = "ingest"

# The decoded message columns required for routing.
ROUTING_FIELDS = [
    "bucket",
    "src_file_path",
    "etag",
    "dir_name",
    "full_file_path",
    "filename",
]


@dataclass(frozen=True)
class Layout:
    """Naming and storage location options for target tables.

    ``version`` is the table's suffix and folder; an empty string omits both. With ``version_from_folder``, the
    path's second folder overrides it when present. ``shared_bucket`` stores all datasets in one bucket instead
    of one per dataset. ``append_load_id`` routes new content under an existing name to a separate table.
    """

    version: str = DEFAULT_VERSION
    version_from_folder: bool = False
    shared_bucket: bool = False
    append_load_id: bool = False

    def __post_init__(self) -> None:
        if not re.fullmatch(r"(?:[A-Za-z0-9_]*[A-Za-z0-9])?", self.version):
            raise ValueError(f"Not a valid version: {self.version!r}")


def _build_table_name(namespace: Column | str, *parts: Column | str) -> Column:
    """Join the parts into a valid qualified table name, replacing hyphens and stripping trailing underscores."""
    table = F.rtrim(
        F.replace(F.concat_ws("_", *parts), F.lit("-"), F.lit("_")), F.lit("_")
    )
    return F.lower(F.concat_ws(".", namespace, table))


def _staging_columns() -> dict[str, Column]:
    return {
        "staging_table": _build_table_name(
            F.lit(STAGING_NAMESPACE), "dataset", "load_id"
        ),
        "staging_folder": paths.join(
            F.lit(f"{STAGING_BUCKET}/{STAGING_PREFIX}"), "dataset", "load_id"
        ),
    }


def route_uploads(uploads: DataFrame, layout: Layout = Layout()) -> DataFrame:
    """Add routing columns to decoded messages: ``source``, ``dataset``, ``version``, ``load_id``,
    ``target_table``, ``location``, ``staging_table``, ``staging_folder`` and ``staging_file``.

    ``base_table`` and ``base_location`` identify the target without the load ID suffix.
    """
    version = F.lit(layout.version or None).cast("string")
    if layout.version_from_folder:
        version = F.coalesce(paths.folder("src_file_path", 2), version)
    bucket_prefix = [F.lit(SHARED_BUCKET)] if layout.shared_bucket else []
    suffix = ["load_id"] if layout.append_load_id else []
    base_table = _build_table_name("dataset", "filename", "version")
    base_location = paths.join(*bucket_prefix, "dataset", "version", "filename")
    staging_columns = _staging_columns()
    parquet_name = F.regexp_replace(
        paths.last_segment("src_file_path"), r"\.csv\z", ".parquet"
    )
    return uploads.withColumns(
        {
            "source": paths.join("bucket", "src_file_path"),
            "dataset": F.lower("dir_name"),
            "version": version,
            "load_id": names.load_id("etag", "full_file_path"),
        }
    ).withColumns(
        {
            "base_table": base_table,
            "base_location": base_location,
            "target_table": _build_table_name(
                "dataset", "filename", "version", *suffix
            ),
            "location": F.concat_ws("_", base_location, *suffix),
            **staging_columns,
            "staging_file": paths.join(staging_columns["staging_folder"], parquet_name),
        }
    )


def deduplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Keep the first message per ``full_file_path`` and ``etag``, adding the message count as ``n_messages``."""
    first_message = F.min_by(F.struct("*"), "message_id").alias("first")
    deduplicated = uploads.groupBy("full_file_path", "etag").agg(
        first_message, F.count("*").alias("n_messages")
    )
    return deduplicated.select("first.*", "n_messages")


def find_target_collisions(routes: DataFrame) -> DataFrame:
    """Find target tables that multiple sources are routed to. Only the first source to load gets the table."""
    per_upload = routes.groupBy("target_table", "source", "etag", "location").agg(
        F.count("*").alias("n_messages"),
        F.min("message_id").alias("first_id"),
        F.max("message_id").alias("last_id"),
    )
    return (
        per_upload.groupBy("target_table")
        .agg(
            F.sum("n_messages").alias("n_messages"),
            F.count_distinct("source").alias("n_sources"),
            F.count_distinct("etag").alias("n_etags"),
            F.count_distinct("location").alias("n_locations"),
            F.min_by("source", "first_id").alias("first_source"),
            F.max_by("source", "last_id").alias("last_source"),
        )
        .where("n_sources > 1")
    )


def build_sanitised_target(object_key: Column) -> Column:
    """Build a sanitised table name for an object whose path does not yield a valid one, or null if that is not possible."""
    folder = F.nullif(names.sanitise(paths.folder(object_key, 1)), F.lit(""))
    dataset = F.coalesce(folder, F.lit(DEFAULT_DATASET))
    name = names.sanitise(paths.stem(object_key))
    is_valid = names.is_identifier_prefix(dataset) & names.is_identifier_prefix(name)
    return F.when(is_valid, _build_table_name(dataset, name, F.lit(DEFAULT_VERSION)))


def route_by_tags(objects: DataFrame) -> DataFrame:
    """Route listed objects by their ``dataset`` and ``version`` tags, falling back to their folders, then the defaults."""

    def resolve_setting(name: str, depth: int, default: str) -> dict[str, Column]:
        matching_tags = F.filter(
            "tags", lambda tag: (tag.tag_key == name) & (tag.tag_value != "")
        )
        tag_value = F.get(matching_tags, 0).tag_value
        folder = paths.folder("object_key", depth)
        origin = (
            F.when(tag_value.isNotNull(), "tag")
            .when(folder.isNotNull(), "folder")
            .otherwise("default")
        )
        return {
            name: F.coalesce(tag_value, folder, F.lit(default)),
            f"{name}_from": origin,
        }

    stem = paths.stem("object_key")
    is_valid = names.is_identifier(F.col("dataset")) & names.is_identifier(
        F.concat_ws("_", stem, "version")
    )
    return objects.withColumns(
        resolve_setting("dataset", 1, DEFAULT_DATASET)
        | resolve_setting("version", 2, DEFAULT_VERSION)
    ).select(
        "object_id",
        "dataset",
        "version",
        "dataset_from",
        "version_from",
        is_valid.alias("is_valid"),
        F.when(is_valid, _build_table_name("dataset", stem, "version")).alias(
            "target_table"
        ),
        F.when(is_valid, paths.join(F.lower("dataset"), "version", stem)).alias(
            "location"
        ),
    )


def route_requests(requests: DataFrame) -> DataFrame:
    """Validate the JSON settings in each load request's ``conf`` and assign a new target table to every attempt.

    ``status`` is the first of ``bad_settings``, ``not_csv``, ``bad_path`` and ``bad_identifier`` that applies,
    otherwise ``ok``. All other columns except ``request_id`` are null unless the status is ``ok``.
    """
    field_types = {
        "ingest_key": "string",
        "dataset": "string",
        "debug": "boolean",
        "ingest_delete": "boolean",
    }
    conf_schema = f"STRUCT<{', '.join(f'{name}: VARIANT' for name in field_types)}>"
    parsed_requests = strict_json.with_parsed_json(
        requests, "conf", conf_schema, "_conf"
    ).withColumns(
        {
            name: strict_json.get_typed_field(f"_conf.{name}", sql_type)
            for name, sql_type in field_types.items()
        }
    )
    type_mismatch_sql = " OR ".join(
        f"_conf.{name} IS NOT NULL AND {name} IS NULL" for name in field_types
    )
    has_invalid_settings = F.expr(f"ingest_key IS NULL OR {type_mismatch_sql}")
    dataset = names.sanitise(F.coalesce("dataset", paths.parent("ingest_key")))
    status = (
        F.when(has_invalid_settings, "bad_settings")
        .when(~paths.is_csv("ingest_key"), "not_csv")
        .when(~paths.has_valid_folders("ingest_key"), "bad_path")
        .when(~names.is_identifier(dataset), "bad_identifier")
        .otherwise("ok")
    )
    routes = parsed_requests.select(
        "request_id",
        status.alias("status"),
        "ingest_key",
        dataset.alias("dataset"),
        F.concat_ws(
            "_", names.run_fingerprint("dag_id", "run_id", "task_id"), "try_number"
        ).alias("load_id"),
        F.expr("debug IS TRUE AS debug"),
        F.expr("ingest_delete IS TRUE AS ingest_delete"),
    ).withColumns(
        {
            "target_table": _build_table_name(
                F.lit(REQUEST_NAMESPACE), "dataset", "load_id"
            ),
            "location": paths.join(
                F.lit(f"{SHARED_BUCKET}/{REQUEST_NAMESPACE}"), "dataset", "load_id"
            ),
            **_staging_columns(),
        }
    )
    detail_columns = [
        name for name in routes.columns if name not in ("request_id", "status")
    ]
    return routes.withColumns(
        {
            name: F.expr(f"CASE WHEN status = 'ok' THEN {name} END")
            for name in detail_columns
        }
    )
