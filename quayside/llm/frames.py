"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.texts import SLICE_BYTES, slices
from quayside.operators.pinning import checkpoint
from quayside.workers import ship_package

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_of(column: Column | str) -> Column:
    """Normalise a text column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def make_batch_udf(
    spark: SparkSession,
    compute: Callable[..., pa.Array],
    returns: str,
    split_batch: Callable[[pa.Array], Iterable[slice]] = lambda _: [slice(None)],
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``compute``, which maps Arrow arrays to an array of the same length.

    ``split_batch`` slices each batch based on its first column, and ``compute`` is called once per slice.
    """
    ship_package(spark)

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in split_batch(columns[0]):
                yield compute(*(column[row_slice] for column in columns))

    # Mark the UDF nondeterministic so the optimiser does not evaluate it again for a filter on its result.
    return F.arrow_udf(process_batches, returns).asNondeterministic()


def make_text_udf(
    spark: SparkSession,
    compute: Callable[..., pa.Array],
    returns: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Like :func:`make_batch_udf`, but the first argument is a text column, processed ``slice_bytes`` at a time.

    Memory usage therefore scales with the longest text rather than with the batch or partition size.
    """
    batch_udf = make_batch_udf(
        spark, compute, returns, partial(slices, max_bytes=slice_bytes)
    )
    return lambda text, *other_cols: batch_udf(text_of(text), *other_cols)


def map_batches(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator],
    returns: str,
) -> DataFrame:
    """Apply ``compute`` to the Arrow batches of each partition."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(compute, returns)


def map_slices(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], dict],
    returns: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each ``slice_bytes`` slice of rows to a dict of output arrays. The ``text`` column must be non-null."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(batch["text"], slice_bytes):
                yield pa.record_batch(compute(batch[row_slice]))

    return map_batches(rows, process_slices, returns)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct: Column, *fields: str) -> DataFrame:
    """Add the given struct fields (all by default) as top-level columns, overwriting columns of the same name."""
    temp_col = unique_column_name(rows, "_fields")
    rows = rows.withColumn(temp_col, struct)
    fields = fields or rows.schema[temp_col].dataType.names
    return rows.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def document_join_key(id_col: str, text_col: str) -> Column:
    """Build a compact join key that distinguishes documents even when ids are null or duplicated."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))


def checkpoint_and_clean_shuffle(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame and have Spark delete its upstream shuffle files immediately."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        # A DataFrame reads this setting when it is created, so create a new one.
        return checkpoint(rows.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Sample at most ``max_rows`` documents labelled 0 or 1, returning ``draw``, ``label`` and ``text``.

    ``draw`` is a hash of the id and the lowest hashes are selected, so the sample is independent of partitioning.
    Rows are deduplicated by id, taking the maximum label and the lexicographically smallest text.
    """
    label = F.col(label_col).try_cast("double")
    valid_labels = labels.where(F.col(id_col).isNotNull() & label.isin(0, 1))
    valid_labels = valid_labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max(label).cast("int").alias("label")
    )
    # About twice max_rows hashes fall below this threshold, so the tasks together send little more than the sample.
    hash_threshold = min(
        -(2**63) + 2**64 * (2 * max_rows + 100) // max(valid_labels.count(), 1),
        2**63 - 1,
    )
    sampled_labels = (
        valid_labels.withColumn("draw", F.xxhash64("id"))
        .where(F.col("draw") <= hash_threshold)
        .orderBy("draw")
        .limit(max_rows)
    )
    sampled_docs = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text")
    ).join(F.broadcast(sampled_labels), "id")
    return sampled_docs.groupBy("draw", "label").agg(
        text_of(F.min("text")).alias("text")
    )
