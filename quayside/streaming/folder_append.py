"""Incrementally append each new file in a feed to one typed table, instead of reloading the whole folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.csv_files import read_headers
from quayside.operators.declared import read_positional
from quayside.operators.feeds import Deliveries, feed_files
from quayside.operators.joins import lookup_join
from quayside.operators.pinning import checkpoint, pin
from quayside.sinks.batch_log import COMPACTION_FACTOR, BatchLog
from quayside.sinks.lake import Lake
from quayside.sources.store import ARRIVAL_ORDER, ObjectStore
from quayside.streaming.consumer import OrderedConsumer


class FolderAppendConsumer(OrderedConsumer):
    """Consumes a stream of object listing rows and appends each of the feed's files to ``table`` atomically.

    ``files`` records each file's outcome: ``appended``, ``resent`` if its eTag was already appended, or the
    rejection reason.
    """

    order = ARRIVAL_ORDER

    def __init__(
        self, lake: Lake, store: ObjectStore, feed: str, schema: dict[str, str]
    ) -> None:
        super().__init__(lake, f"append-{feed}")
        self._store = lake.private_copy(store)
        self._feed = feed
        self._schema = schema
        columns_ddl = ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in schema.items()
        )
        self.table = BatchLog(
            lake.spark,
            self.state_path("table"),
            f"object_id BIGINT, record_no BIGINT, {columns_ddl}",
        )
        outcome_schema = "object_id BIGINT, etag STRING, outcome STRING"
        self.files = BatchLog(
            lake.spark, self.state_path("files"), outcome_schema, COMPACTION_FACTOR
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return feed_files(stream, self._feed)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        deliveries = Deliveries(self._store, batch.distinct())
        headers = read_headers(deliveries.records)
        parsed_df = checkpoint(
            read_positional(deliveries.records, headers, self._schema).drop("line")
        )
        errors_df = (
            parsed_df.where("reason IS NOT NULL")
            .groupBy("object_id")
            .agg(F.expr("min_by(reason, record_no) AS fault"))
        )
        rejection_expr = f"""CASE WHEN header_no IS NULL THEN 'empty'
                           WHEN header IS NULL THEN 'bad_header'
                           WHEN n_columns <> {len(self._schema)} THEN 'wrong_column_count'
                           ELSE fault END AS refusal"""
        validated_df = checkpoint(
            deliveries.files.rows.join(headers.rows, "object_id", "left")
            .join(errors_df, "object_id", "left")
            .selectExpr(*ARRIVAL_ORDER, "etag", rejection_expr)
        )
        new_files = pin(
            validated_df.where("refusal IS NULL")
            .groupBy("etag")
            .agg(F.min_by("object_id", F.struct(*ARRIVAL_ORDER)).alias("object_id"))
            .join(
                self.files.read_before(batch_id).where("outcome = 'appended'"),
                "etag",
                "anti",
            )
            .selectExpr("object_id", "'appended' AS appended")
        )
        self.table.append(
            lookup_join(parsed_df, new_files, "object_id", "semi"), batch_id
        )
        outcome = F.coalesce("refusal", "appended", F.lit("resent"))
        self.files.append(
            validated_df.join(new_files.rows, "object_id", "left").withColumn(
                "outcome", outcome
            ),
            batch_id,
        )
