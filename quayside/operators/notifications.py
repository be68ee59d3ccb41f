"""Decode, validate and build an object store's JSON event notifications.

Messages are rows of ``message_id``, ``received_at`` and ``body``. Rows with the same id are duplicates.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import names, paths, spelling, strict_json
from quayside.functions.evaluation import add_columns_without_pushdown

UPLOAD_FIELDS = [
    "user",
    "bucket",
    "src_file_path",
    "etag",
    "file_name",
    "dir_name",
    "full_file_path",
    "head_path",
    "filename",
]
CREATED_EVENT = "s3:ObjectCreated:Put"

# Covers only the message fields that are read.
_MESSAGE_SCHEMA = """STRUCT<Key: VARIANT, Records: ARRAY<STRUCT<
    eventName: VARIANT,
    eventTime: VARIANT,
    userIdentity: STRUCT<principalId: VARIANT>,
    s3: STRUCT<bucket: STRUCT<name: VARIANT>,
               object: STRUCT<key: VARIANT, eTag: VARIANT, size: VARIANT, sequencer: VARIANT>>>>>"""
_EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


class RejectedMessageError(Exception):
    """A message was rejected in strict mode."""


def _parse_event_time() -> Column:
    text = F.col("_record.eventTime").try_cast("string")
    is_utc_millis = spelling.matches_fully(text, r".{10}T.{8}\.[0-9]{3}Z")
    return F.when(
        is_utc_millis, spelling.cast_if_fits(F.substring(text, 1, 23), "timestamp_ntz")
    )


def decode(messages: DataFrame) -> DataFrame:
    """Add each message's ``status``, the ``UPLOAD_FIELDS``, and its first record's ``event_time``,
    ``size_bytes`` and fully decoded ``object_key``.

    The status is the first of ``malformed``, ``not_csv``, ``bad_path`` and ``bad_identifier`` that applies,
    otherwise ``ok``. Duplicates are kept, so this also works in a stateless streaming query.
    """
    parsed = strict_json.with_parsed_json(messages, "body", _MESSAGE_SCHEMA, "_message")
    first_record = parsed.selectExpr("*", "get(_message.Records, 0) AS _record")
    required_fields, derived_columns = _build_decode_columns()
    return add_columns_without_pushdown(first_record, **required_fields).select(
        *messages.columns, *derived_columns
    )


@cache
def _build_decode_columns() -> tuple[dict[str, Column], tuple[Column, ...]]:
    """Return the required message fields and the derived columns. Cached for reuse across batches."""
    required_fields = {
        "full_file_path": strict_json.get_typed_field("_message.Key"),
        "user": strict_json.get_typed_field("_record.userIdentity.principalId"),
        "bucket": strict_json.get_typed_field("_record.s3.bucket.name"),
        "etag": strict_json.get_typed_field("_record.s3.object.eTag"),
        "_key": strict_json.get_typed_field("_record.s3.object.key"),
    }
    path = paths.decode_slashes("_key")
    dir_name = paths.first_segment(path)
    filename = paths.stem("full_file_path")
    status = (
        F.when(
            F.expr(" OR ".join(f"`{name}` IS NULL" for name in required_fields)),
            "malformed",
        )
        .when(~paths.is_csv(path), "not_csv")
        .when(~paths.has_valid_folders(path), "bad_path")
        .when(
            ~(names.is_identifier(dir_name) & names.is_identifier_prefix(filename)),
            "bad_identifier",
        )
        .otherwise("ok")
    )
    return required_fields, (
        status.alias("status"),
        "user",
        "bucket",
        path.alias("src_file_path"),
        "etag",
        F.replace(path, F.lit(paths.CSV_SUFFIX)).alias("file_name"),
        dir_name.alias("dir_name"),
        "full_file_path",
        paths.parent("full_file_path").alias("head_path"),
        filename.alias("filename"),
        _parse_event_time().alias("event_time"),
        strict_json.get_typed_field("_record.s3.object.size", "bigint").alias(
            "size_bytes"
        ),
        paths.decode_key(F.col("_key")).alias("object_key"),
    )


def is_upload() -> Column:
    """Return whether a decoded message is well-formed and refers to a CSV object, regardless of its location."""
    return ~F.col("status").isin("malformed", "not_csv")


def uploads(messages: DataFrame, *columns: str) -> DataFrame:
    """Return ``message_id`` and the given decoded columns, with one row per CSV upload message.

    Deduplication runs after decoding, so only these columns are shuffled and not the message bodies.
    """
    return decode(messages).where(is_upload()).select("message_id", *columns).distinct()


def filter_routable_uploads(messages: DataFrame, *columns: str) -> DataFrame:
    """Like :func:`uploads`, but keep only the messages whose path maps to a valid table name."""
    return (
        decode(messages)
        .where("status = 'ok'")
        .select("message_id", *columns)
        .distinct()
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Return one row per message with its ``status`` and ``path``, plus its ``body`` if it was rejected."""
    return (
        decode(messages)
        .selectExpr(
            "message_id",
            "status",
            "CASE WHEN status <> 'malformed' THEN src_file_path END AS path",
            "CASE WHEN status <> 'ok' THEN body END AS body",
        )
        .distinct()
    )


def raise_on_rejection(validated: DataFrame) -> None:
    """Enforce strict mode: raise RejectedMessageError for the first message whose ``status`` is not ``ok``."""
    first_rejected = (
        validated.where("status <> 'ok'")
        .select("message_id", "status")
        .orderBy("message_id")
        .first()
    )
    if first_rejected:
        raise RejectedMessageError(
            f"Message {first_rejected.message_id} was rejected as {first_rejected.status}"
        )


def event_log(messages: DataFrame) -> DataFrame:
    """Explode messages into one typed row per record, for any event, bucket or file type. Duplicates are kept."""
    parsed = strict_json.with_parsed_json(messages, "body", _MESSAGE_SCHEMA, "_message")
    exploded = parsed.selectExpr(
        "message_id", "posexplode(_message.Records) AS (_index, _record)"
    )
    events = add_columns_without_pushdown(
        exploded,
        event_name=strict_json.get_typed_field("_record.eventName"),
        bucket_name=strict_json.get_typed_field("_record.s3.bucket.name"),
        object_key=paths.decode_key(
            strict_json.get_typed_field("_record.s3.object.key")
        ),
        sequencer=strict_json.get_typed_field("_record.s3.object.sequencer"),
    )
    return events.select(
        "message_id",
        (F.col("_index") + 1).alias("record_no"),
        "event_name",
        _parse_event_time().alias("event_time"),
        strict_json.get_typed_field("_record.userIdentity.principalId").alias(
            "principal"
        ),
        "bucket_name",
        "object_key",
        strict_json.get_typed_field("_record.s3.object.eTag").alias("etag"),
        strict_json.get_typed_field("_record.s3.object.size", "bigint").alias(
            "size_bytes"
        ),
        "sequencer",
    )


def with_upload_body(objects: DataFrame, principal: str) -> DataFrame:
    """Add the ``full_file_path`` and ``body`` of a synthetic upload notification to each row of an object listing."""
    full_file_path = paths.join("bucket_name", "object_key")
    bucket = F.struct(F.col("bucket_name").alias("name"))
    s3_object = F.struct(
        F.url_encode("object_key").alias("key"),
        F.col("size_bytes").alias("size"),
        F.col("etag").alias("eTag"),
    )
    record = F.struct(
        F.lit("2.0").alias("eventVersion"),
        F.col("last_modified").alias("eventTime"),
        F.lit(CREATED_EVENT).alias("eventName"),
        F.struct(F.lit(principal).alias("principalId")).alias("userIdentity"),
        F.struct(bucket.alias("bucket"), s3_object.alias("object")).alias("s3"),
    )
    message = F.struct(
        F.lit(CREATED_EVENT).alias("EventName"),
        full_file_path.alias("Key"),
        F.array(record).alias("Records"),
    )
    body = F.to_json(message, {"timestampNTZFormat": _EVENT_TIME_FORMAT})
    return objects.withColumns({"full_file_path": full_file_path, "body": body})
