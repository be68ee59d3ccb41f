"""Store a tokenized corpus as files of checksummed records, with an offset index for shuffled reads.

    <folder>/records/  record files, sorted by ascending document id when read in file name order
    <folder>/index/    Parquet: the doc_id, file, offset, n_bytes and n_tokens of every record
    <folder>/files/    Parquet: every file with its n_records, n_tokens and start (its token offset in the corpus)

Each task attempt writes to unique file names, and only the index rows of the attempt that Spark commits are kept.
A failed or duplicated attempt therefore leaves only orphan files, which readers ignore. ``files`` is written last.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.frames import map_batches, text_of
from quayside.llm.records import encode_record, read_record
from quayside.llm.texts import to_list_array, lengths_to_offsets, slices
from quayside.llm.token_encoder import TokenEncoder
from quayside.llm.vocabularies import read_vocabulary
from quayside.operators.ordering import OrderedRows
from quayside.sources.tables import escape_glob
from quayside.storage import Storage, unique_token
from quayside.workers import TaskFolder

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_INDEX_SCHEMA = (
    "doc_id bigint, file string, offset bigint, n_bytes bigint, n_tokens bigint"
)
_FILES_SCHEMA = "file string, n_records bigint, n_tokens bigint, start bigint"
_BUFFER_BYTES = 1024 * 1024
_TOKENS_PER_BATCH = 1024 * 1024


@dataclass(frozen=True)
class _RecordWriter:
    """Writes a partition of sorted documents to record files and yields their index rows."""

    folder: TaskFolder
    encoder: Broadcast[TokenEncoder]
    end_id: int
    file_bytes: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = self._records(batches)
        partition_id = TaskContext.get().partitionId()
        attempt_id = unique_token()
        for file_no, first in zip(count(), records):
            yield self._write_file(
                f"part-{partition_id:07d}-{file_no:05d}-{attempt_id}.rec",
                chain([first], records),
            )

    def _records(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        encoder = self.encoder.value
        id_dtype = "<u2" if max(encoder.largest_id, self.end_id) < 1 << 16 else "<u4"
        for batch in batches:
            for chunk in slices(batch["text"]):
                encoded = encoder.encode(batch["text"][chunk])
                ends = encoded.offsets.to_numpy()[1:]
                ids = np.insert(
                    encoded.values.to_numpy().astype(id_dtype), ends, self.end_id
                )
                yield from zip(
                    batch["doc_id"][chunk].to_pylist(),
                    np.split(ids, ends + np.arange(1, len(ends) + 1)),
                )

    def _write_file(
        self, file_name: str, records: Iterable[tuple[int | None, np.ndarray]]
    ) -> pa.RecordBatch:
        """Write records until the file reaches ``file_bytes`` or the input ends, and return their index rows."""
        file_system, folder = self.folder.connect()
        doc_ids, offsets, n_tokens = [], [0], []
        with file_system.open_output_stream(
            f"{folder}/{file_name}", buffer_size=_BUFFER_BYTES
        ) as sink:
            for doc_id, ids in records:
                doc_ids.append(doc_id)
                n_tokens.append(len(ids))
                offsets.append(offsets[-1] + sink.write(encode_record(doc_id, ids)))
                if offsets[-1] >= self.file_bytes:
                    break
        id_cols = {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "file": pa.repeat(file_name, len(doc_ids)),
        }
        return pa.record_batch(
            id_cols
            | {
                "offset": offsets[:-1],
                "n_bytes": np.diff(offsets),
                "n_tokens": n_tokens,
            }
        )


def _scan_record_files(
    folder: TaskFolder, files: pa.RecordBatch
) -> Iterator[tuple[int | None, int, np.ndarray]]:
    file_system, path = folder.connect()
    for file in files.to_pylist():
        start = file["start"]
        with file_system.open_input_stream(
            f"{path}/{file['file']}", buffer_size=_BUFFER_BYTES
        ) as stream:
            for _ in range(file["n_records"]):
                doc_id, ids = read_record(stream)
                yield doc_id, start, ids
                start += len(ids)


def _read_indexed_records(
    folder: TaskFolder, entries: pa.RecordBatch
) -> Iterator[tuple[int | None, int, np.ndarray]]:
    file_system, path = folder.connect()
    for entry in entries.to_pylist():
        with file_system.open_input_file(f"{path}/{entry['file']}") as file:
            doc_id, ids = read_record(
                io.BytesIO(file.read_at(entry["n_bytes"], entry["offset"]))
            )
        yield doc_id, entry["draw"], ids


def _to_record_batches(
    records: Iterator[tuple], sort_col: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    """Group (document id, sort key, token ids) records into Arrow batches with a bounded token count."""
    for first in records:
        batch, n_tokens = [], 0
        for record in chain([first], records):
            batch.append(record)
            if (n_tokens := n_tokens + len(record[-1])) >= _TOKENS_PER_BATCH:
                break
        doc_ids, sort_keys, sequences = zip(*batch)
        if packed:
            ids = pa.array(
                [sequence.astype("<u4").tobytes() for sequence in sequences],
                pa.binary(),
            )
        else:
            ids = to_list_array(
                lengths_to_offsets([*map(len, sequences)]),
                np.concatenate(sequences).astype(np.int32),
            )
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                sort_col: pa.array(sort_keys),
                "ids": ids,
            }
        )


@dataclass(frozen=True)
class TokenFileStore:
    """A directory of token files. Reads verify every checksum and fail on a corrupt or missing record."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_path: str | None = None,
        end_id: int = 0,
        id_col: str = "doc_id",
        text_col: str = "text",
        file_bytes: int = 128 * 1024 * 1024,
    ) -> TokenFileStore:
        """Write each row's token ids, followed by ``end_id``, to a directory that must be new or empty.

        A null or empty text produces only ``end_id``. Null document ids sort last, ties are broken by a hash of the
        text, and duplicate rows are preserved. Empty input produces a store that reads as empty.
        """
        spark = docs.sparkSession
        storage = Storage(spark)
        store = cls(spark, folder)
        if storage.names(folder):
            raise FileExistsError(f"{folder} is not empty.")
        encoder = spark.sparkContext.broadcast(
            TokenEncoder(read_vocabulary(tokenizer_path, DEFAULT_TOKENIZER))
        )
        storage.make_folder(f"{folder}/records")

        text_df = docs.select(
            F.col(id_col).cast("bigint").alias("doc_id"),
            text_of(text_col).alias("text"),
        )
        sorted_df = text_df.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
        writer = _RecordWriter(store._records, encoder, end_id, file_bytes)
        map_batches(sorted_df, writer.write, _INDEX_SCHEMA).write.parquet(
            f"{folder}/index"
        )

        files = (
            store.index()
            .groupBy("file")
            .agg(F.count("*").alias("n_records"), F.sum("n_tokens").alias("n"))
        )
        files = (
            OrderedRows.of(files, [], ["file"]).with_running_sum(F.col("n"), "end").rows
        )
        files.selectExpr(
            "file", "n_records", "n AS n_tokens", "end - n AS start"
        ).write.parquet(f"{folder}/files")
        return store

    def index(self) -> DataFrame:
        """Return the index with the file, byte offset and size of each document's record."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(
            escape_glob(f"{self.folder}/index")
        )

    def files(self) -> DataFrame:
        """Return the manifest of committed record files."""
        return self.spark.read.schema(_FILES_SCHEMA).parquet(
            escape_glob(f"{self.folder}/files")
        )

    def read(self, packed: bool = False) -> DataFrame:
        """Scan the files, one per task, and return ``doc_id``, ``start`` (the token offset in the corpus) and ``ids``.

        ``ids`` is an array or, if ``packed``, a binary value of little-endian unsigned 32-bit integers.
        """
        files = self.files()
        return self._read(
            files.repartitionByRange(max(files.count(), 1), "file"),
            _scan_record_files,
            "start",
            packed,
        )

    def read_shuffled(self, seed: int, packed: bool = False) -> DataFrame:
        """Return each ``doc_id`` and its ``ids``, ordered by ``draw``, a pseudorandom sort key derived from ``seed``.

        Only the index is sorted. The records are then fetched individually by offset.
        """
        entries = (
            self.index()
            .withColumn("draw", F.xxhash64(F.lit(seed), "file", "offset"))
            .orderBy("draw")
        )
        return self._read(entries, _read_indexed_records, "draw", packed)

    @property
    def _records(self) -> TaskFolder:
        return TaskFolder.of(self.spark, f"{self.folder}/records")

    def _read(
        self, df: DataFrame, fetch_fn: Callable, sort_col: str, packed: bool
    ) -> DataFrame:
        fetch_batch = partial(fetch_fn, self._records)

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _to_record_batches(
                chain.from_iterable(map(fetch_batch, batches)), sort_col, packed
            )

        return map_batches(
            df,
            read,
            f"doc_id bigint, {sort_col} bigint, ids {'binary' if packed else 'array<int>'}",
        )
