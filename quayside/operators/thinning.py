"""Skip CSV lines that add no new value format to any column, to speed up type inference.

Classifying a cell in Spark takes several regex evaluations, yet nearly all cells have the same format as an earlier one
in their column. Arrow detects those per batch, so Spark only has to classify the lines that contain a new format.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.workers import ship_package

_QUOTES = ['"', "'"]


def select_representative_lines(
    lines: DataFrame,
    keep: Column,
    tokens: Column,
    may_be_typed: str,
    alike: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the ``lines`` that satisfy ``keep``, plus enough of the rest to cover every value class in each column.

    ``lines`` must have ``object_id``, ``text``, ``delimiter`` and the pass-through columns in ``carry``. A line's fields
    are its ``tokens`` or, if null, its text split on the delimiter. Lines with different field counts share no columns.

    Fields are in the same value class if they are equal, or if they have the same quoting and their unquoted values
    either both fail to match ``may_be_typed`` or have the same first match in ``alike``. Patterns use RE2 syntax.
    Empty fields are ignored.
    """
    # Lines without tokens get an empty array: Spark's Arrow writer takes quadratic time over a run of null arrays.
    tokens = F.coalesce(F.when(~keep, tokens), F.array())
    flagged_lines = lines.select(
        "object_id",
        "text",
        "delimiter",
        *carry,
        keep.alias("_keep"),
        tokens.alias("_tokens"),
    )

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep_mask = batch["_keep"].to_numpy(zero_copy_only=False)
            if not keep_mask.all():
                row_indices, fields = _split_fields(batch, ~keep_mask)
                file_ids = (
                    batch["object_id"]
                    .dictionary_encode()
                    .indices.to_numpy()[row_indices]
                )
                keep_mask[
                    row_indices[
                        _first_row_per_value_class(
                            file_ids, fields, may_be_typed, alike
                        )
                    ]
                ] = True
            yield batch.drop_columns(["_keep", "_tokens"]).filter(keep_mask)

    ship_package(lines.sparkSession)
    return flagged_lines.mapInArrow(
        filter_batches, flagged_lines.drop("_keep", "_tokens").schema
    )


def _split_fields(
    batch: pa.RecordBatch, row_mask: np.ndarray
) -> tuple[np.ndarray, pa.ListArray]:
    """Return the row indices and fields of the lines selected by ``row_mask``. Input order is not preserved."""
    has_tokens = pc.list_value_length(batch["_tokens"]).to_numpy() > 0
    row_indices = [np.flatnonzero(row_mask & has_tokens)]
    fields = [batch["_tokens"].take(row_indices[0])]
    delimiters = batch["delimiter"].dictionary_encode()
    for delimiter_id, delimiter in enumerate(delimiters.dictionary.to_pylist()):
        row_indices.append(
            np.flatnonzero(
                row_mask & ~has_tokens & (delimiters.indices.to_numpy() == delimiter_id)
            )
        )
        fields.append(
            pc.split_pattern(batch["text"].take(row_indices[-1]), delimiter).cast(
                fields[0].type
            )
        )
    return np.concatenate(row_indices), pa.concat_arrays(fields)


def _first_row_per_value_class(
    file_ids: np.ndarray, fields: pa.ListArray, may_be_typed: str, alike: Sequence[str]
) -> np.ndarray:
    """Return the index of the first row containing each value class, per file and column."""
    cells = fields.flatten()
    row_indices = pc.list_parent_indices(fields).to_numpy()
    offsets = fields.offsets.to_numpy().astype(np.int64)
    group_keys = file_ids.astype(np.int64) << 32 | np.diff(offsets)
    _, first_rows, group_ids = np.unique(
        group_keys, return_index=True, return_inverse=True
    )
    # Identify each column by the index of its first cell in the flattened array.
    column_ids = (
        np.arange(len(cells))
        + (offsets[first_rows[group_ids]] - offsets[:-1])[row_indices]
    )
    is_non_empty = pc.binary_length(cells).to_numpy() > 0
    column_class_keys = pa.array(
        (column_ids << 32 | _classify_values(cells, may_be_typed, alike))[is_non_empty]
    )
    # Dictionary indices are assigned in order of appearance, so their running maximum increases only at first occurrences.
    running_max = np.maximum.accumulate(
        column_class_keys.dictionary_encode().indices.to_numpy()
    )
    return row_indices[is_non_empty][np.diff(running_max, prepend=-1) > 0]


def _classify_values(
    cells: pa.Array, may_be_typed: str, alike: Sequence[str]
) -> np.ndarray:
    """Return an integer ID for each cell, shared only by cells in the same value class."""

    def matches_fully(values: pa.Array, pattern: str) -> np.ndarray:
        return pc.match_substring_regex(values, rf"\A(?s:{pattern})\z").to_numpy(
            zero_copy_only=False
        )

    encoded_cells = cells.dictionary_encode()
    tokens = values = encoded_cells.dictionary.cast(pa.large_binary())
    quote_ids = np.zeros(len(tokens), np.int64)
    for quote_id, quote in enumerate(_QUOTES, 1):
        is_quoted = pc.and_(pc.starts_with(tokens, quote), pc.ends_with(tokens, quote))
        is_quoted = pc.and_(is_quoted, pc.greater(pc.binary_length(tokens), 1))
        if is_quoted.true_count:
            values = pc.if_else(is_quoted, pc.binary_slice(tokens, 1, -1), values)
            quote_ids[is_quoted.to_numpy(zero_copy_only=False)] = quote_id
    class_ids = np.zeros(len(tokens), np.int64)
    unclassified = np.flatnonzero(matches_fully(values, may_be_typed))
    for class_id, pattern in enumerate(alike, 1):
        if len(unclassified):
            is_match = matches_fully(values.take(unclassified), pattern)
            class_ids[unclassified[is_match]], unclassified = (
                class_id,
                unclassified[~is_match],
            )
    class_ids[unclassified] = len(alike) + 1 + np.arange(len(unclassified))
    return (class_ids * (len(_QUOTES) + 1) + quote_ids)[
        encoded_cells.indices.to_numpy()
    ]
