"""Materialize DataFrames with reliable checkpoints, so they can be reused and survive executor loss."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DatetimeType, NumericType, StructField

from quayside import settings

# Upper bound on the per-row size of a field, excluding the content of strings and nested values.
_FIELD_BYTES = 16
# DataFrames up to this measured size are coalesced to one partition, so aggregating them needs no shuffle.
_SINGLE_TASK_MAX_BYTES = 8 * 1024 * 1024


@dataclass(frozen=True)
class MaterializedFrame:
    """A checkpointed DataFrame with measured upper bounds on its row count and the size of each column."""

    rows: DataFrame
    max_rows: int
    max_bytes: Mapping[str, int]

    @property
    def can_broadcast(self) -> bool:
        """Whether the measured size is within the broadcast threshold."""
        return sum(self.max_bytes.values()) <= settings.get_broadcast_threshold(
            self.rows.sparkSession
        )

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame to use in a join without key skew: broadcast if small enough, otherwise shuffled."""
        return F.broadcast(self.rows) if self.can_broadcast else self.rows

    def select(self, *columns: str) -> MaterializedFrame:
        """Select the given columns, retaining their size bounds."""
        return MaterializedFrame(
            self.rows.select(*columns),
            self.max_rows,
            {name: self.max_bytes[name] for name in columns},
        )

    def where(self, condition: Column | str) -> MaterializedFrame:
        """Filter the rows. The existing upper bounds remain valid."""
        return replace(self, rows=self.rows.where(condition))

    def narrowed(
        self, transform: Callable[[DataFrame], DataFrame]
    ) -> MaterializedFrame:
        """Apply a transform that only drops or merges data. Re-measure the result only if that may enable a broadcast."""
        reduced_df = transform(self.rows)
        return replace(self, rows=reduced_df) if self.can_broadcast else pin(reduced_df)

    def union(self, other: MaterializedFrame) -> MaterializedFrame:
        """Union with another frame that has the same columns, summing their bounds."""
        column_sizes = {
            name: size + other.max_bytes[name] for name, size in self.max_bytes.items()
        }
        return MaterializedFrame(
            self.rows.unionByName(other.rows),
            self.max_rows + other.max_rows,
            column_sizes,
        )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared checkpoint directory."""
    settings.get_shared_dir(df.sparkSession)
    return df.checkpoint()


def create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small DataFrame from a literal in the query plan. Unlike ``createDataFrame``, this needs no Python worker."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(json.dumps(rows)), f"ARRAY<STRUCT<{schema}>>"))
    )


def _content_bytes_sql(field: StructField) -> str:
    if isinstance(field.dataType, NumericType | BooleanType | DatetimeType):
        return "0L"
    return f"zeroifnull(sum(octet_length(CAST(`{field.name}` AS STRING))))"


def pin(df: DataFrame | MaterializedFrame) -> MaterializedFrame:
    """Checkpoint the DataFrame and collect its size metrics in the same job, unless it is already materialized."""
    if isinstance(df, MaterializedFrame):
        return df
    observation = Observation()
    metrics = F.expr(
        f"to_json(array(count(1), {', '.join(map(_content_bytes_sql, df.schema))})) AS measures"
    )
    checkpointed_df = checkpoint(df.observe(observation, metrics))
    n_rows, *content_sizes = json.loads(observation.get["measures"])
    max_bytes = {
        name: size + n_rows * _FIELD_BYTES
        for name, size in zip(df.columns, content_sizes)
    }
    fits_one_task = sum(max_bytes.values()) <= min(
        _SINGLE_TASK_MAX_BYTES, settings.get_broadcast_threshold(df.sparkSession)
    )
    return MaterializedFrame(
        checkpointed_df.coalesce(1) if fits_one_task else checkpointed_df,
        n_rows,
        max_bytes,
    )


def materialize_literal(
    spark: SparkSession, rows: list[dict], schema: str
) -> MaterializedFrame:
    """Wrap the result of :func:`create_literal_df` with size bounds computed without running a Spark job."""
    df = create_literal_df(spark, rows, schema)
    column_sizes = {
        name: sum(len(json.dumps(row.get(name))) + _FIELD_BYTES for row in rows)
        for name in df.columns
    }
    return MaterializedFrame(df, len(rows), column_sizes)
