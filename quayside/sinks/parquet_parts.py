"""Executor-side Arrow functions that write and summarize Parquet part files. Called by ``typed_files``."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import pyarrow.parquet as pq

from quayside.storage import unique_token
from quayside.workers import TaskFolder

ROWS_PER_GROUP = 100_000

_BYTES_PER_GROUP = 64 * 1024 * 1024
# Below this row count, dictionary encoding adds write time and saves very little space.
_MIN_DICTIONARY_ROWS = 256
_BUFFER_BYTES = 64 * 1024
_ZERO = pa.scalar(0, pa.int32())
_ARROW_TYPES = {
    "boolean": pa.bool_(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "string": pa.string(),
}
_SQL_TYPES = {arrow_type: sql_type for sql_type, arrow_type in _ARROW_TYPES.items()}


def _typed(records: pa.Table, delimiter: str, schema: pa.Schema) -> pa.Table:
    """Parse valid records and cast them to ``schema``, with ``plain_line`` rows before ``quoted_fields`` rows."""
    plain = pc.split_pattern(records["plain_line"], delimiter)
    quoted = records["quoted_fields"]
    cells = pa.chunked_array(
        [chunk.flatten() for chunk in (*plain.chunks, *quoted.chunks)],
        plain.type.value_type,
    )
    cells = cells.combine_chunks()
    # Arrow's per-call overhead dominates for small files, so transpose all cells to column-major order in one call.
    indices = np.arange(len(cells)).reshape(-1, len(schema)).T.ravel()
    values = cells.take(
        pa.array(
            indices,
            mask=pc.binary_length(cells).fill_null(_ZERO).to_numpy()[indices] == 0,
        )
    )
    n_rows = len(cells) // len(schema)
    return pa.Table.from_arrays(
        [values.slice(index * n_rows, n_rows) for index in range(len(schema))],
        schema=schema,
    )


def _iter_row_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Buffer record batches into tables of roughly one row group each."""
    group, n_rows, n_bytes = [], 0, 0
    for batch in batches:
        n_bytes += group[-1].nbytes if group else 0
        if group and (
            n_rows + len(batch) > ROWS_PER_GROUP or n_bytes > _BYTES_PER_GROUP
        ):
            yield pa.Table.from_batches(group)
            group, n_rows, n_bytes = [], 0, 0
        group.append(batch)
        n_rows += len(batch)
    yield pa.Table.from_batches(group)


def _schema(target: dict) -> pa.Schema:
    return pa.schema(
        zip(target["column_names"], map(_ARROW_TYPES.get, target["column_types"]))
    )


def _store(
    root: TaskFolder,
    target: dict,
    part_no: int,
    first: pa.Table,
    rest: Iterable[pa.Table] = (),
) -> None:
    """Write typed row groups to a part file in each target directory. See :func:`write_part`."""
    file_system, base_path = root.connect()
    folders = [f"{base_path}/{folder}" for folder in target["folders"]]
    temp_name = f"_{unique_token()}"
    # Parquet's native types fully describe these columns, so there is no need to embed the Arrow schema.
    options = {
        "compression": "snappy",
        "store_schema": False,
        "use_dictionary": len(first) >= _MIN_DICTIONARY_ROWS,
    }
    with ExitStack() as stack:
        writers = []
        for folder in folders:
            file_system.create_dir(folder)
            sink = stack.enter_context(
                file_system.open_output_stream(
                    f"{folder}/{temp_name}", None, _BUFFER_BYTES
                )
            )
            writers.append(
                stack.enter_context(pq.ParquetWriter(sink, first.schema, **options))
            )
        for table in chain([first], rest):
            for writer in writers:
                writer.write_table(table, ROWS_PER_GROUP)
    for folder in folders:
        file_system.move(
            f"{folder}/{temp_name}",
            f"{folder}/part-{part_no:05d}-{ord(target['delimiter'])}.parquet",
        )


def write_part(
    root: TaskFolder, target: dict, part_no: int, batches: Iterable[pa.RecordBatch]
) -> None:
    """Stream records into one Parquet file in each of the target's ``folders``.

    Each file is renamed to its deterministic final name only when complete, so task retries are idempotent.
    """
    schema = _schema(target)
    tables = (
        _typed(records, target["delimiter"], schema)
        for records in _iter_row_groups(batches)
    )
    _store(root, target, part_no, next(tables), tables)


def _write_small_parts(
    root: TaskFolder, part_no: int, parts: Iterable[tuple[dict, pa.RecordBatch]]
) -> None:
    """Write single-batch parts to their targets. Parts with the same delimiter and column types are parsed together."""
    parts_by_layout = defaultdict(list)
    for target, batch in parts:
        parts_by_layout[target["delimiter"], *target["column_types"]].append(
            (target, batch)
        )
    for layout_parts in parts_by_layout.values():
        targets, batches = zip(*layout_parts)
        records = pa.Table.from_batches(batches).combine_chunks()
        table = _typed(records, targets[0]["delimiter"], _schema(targets[0]))
        is_plain = records["plain_line"].is_valid().to_numpy()
        is_quoted = pc.list_value_length(records["quoted_fields"]).to_numpy() > 0
        target_indices = np.repeat(np.arange(len(batches)), list(map(len, batches)))
        target_indices = np.concatenate(
            [target_indices[is_plain], target_indices[is_quoted]]
        )
        table = table.take(np.argsort(target_indices, kind="stable"))
        offsets = [0, *np.bincount(target_indices, minlength=len(batches)).cumsum()]
        for target, (start, end) in zip(targets, pairwise(offsets)):
            _store(
                root,
                target,
                part_no,
                table.slice(start, end - start).rename_columns(target["column_names"]),
            )


def write_parts(
    root: TaskFolder,
    targets: Mapping[int, str],
    part_no: int,
    batches: Iterator[pa.RecordBatch],
) -> None:
    """Write a partition sorted by ``target_no``. Each target's JSON spec comes from ``targets`` or its first row."""

    def get_target_no(chunk: pa.RecordBatch) -> int:
        return chunk["target_no"][0].as_py()

    def get_target(chunk: pa.RecordBatch) -> dict:
        return json.loads(
            targets.get(get_target_no(chunk)) or chunk["target"][0].as_py()
        )

    def write_interior_chunks(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        """Split the batch by target, write the interior chunks, and return the outer ones, which may span batches."""
        target_nos = batch["target_no"].to_numpy()
        offsets = [
            0,
            *np.flatnonzero(target_nos[1:] != target_nos[:-1]) + 1,
            len(batch),
        ]
        first, *rest = (
            batch.slice(start, end - start) for start, end in pairwise(offsets)
        )
        _write_small_parts(
            root, part_no, ((get_target(chunk), chunk) for chunk in rest[:-1])
        )
        return [first, *rest[-1:]]

    for _, target_chunks in groupby(
        chain.from_iterable(map(write_interior_chunks, batches)), get_target_no
    ):
        first = next(target_chunks)
        write_part(root, get_target(first), part_no, chain([first], target_chunks))


def describe_folders(
    root: TaskFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add the row count, null count and column types of each non-null ``folder``, read from its Parquet footers."""
    file_system, base_path = root.connect()
    summary_type = pa.struct(
        {
            "n_rows": pa.int64(),
            "n_nulls": pa.int64(),
            "column_types": pa.list_(pa.string()),
        }
    )

    def describe_folder(folder: str) -> dict:
        summary = {"n_rows": 0, "n_nulls": 0}
        for file_info in file_system.get_file_info(
            pafs.FileSelector(f"{base_path}/{folder}")
        ):
            if file_info.extension == "parquet":
                footer = pq.read_metadata(file_info.path, filesystem=file_system)
                row_groups = map(footer.row_group, range(footer.num_row_groups))
                column_chunks = (
                    group.column(index)
                    for group in row_groups
                    for index in range(footer.num_columns)
                )
                summary["n_rows"] += footer.num_rows
                summary["n_nulls"] += sum(
                    chunk.statistics.null_count
                    for chunk in column_chunks
                    if chunk.num_values
                )
                summary["column_types"] = [
                    _SQL_TYPES[field.type] for field in footer.schema.to_arrow_schema()
                ]
        return summary

    for batch in batches:
        summaries = pa.array(
            [
                folder and describe_folder(folder)
                for folder in batch["folder"].to_pylist()
            ],
            summary_type,
        )
        yield pa.record_batch(
            [*batch.columns, *summaries.flatten()],
            [*batch.schema.names, *summary_type.names],
        )
