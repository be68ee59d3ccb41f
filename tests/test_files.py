"""Tests for reading files from disk, detecting their CSV dialects and converting them to Parquet.

The files are synthetic, and some are deliberately corrupted.
"""

import csv
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem

from quayside.batch.convert import convert_objects, convert_records
from quayside.batch.load_by_key import load_by_key
from quayside.functions.csv_text import UNPARSEABLE_MARKER
from quayside.operators import dialects
from quayside.operators.pinning import pin
from quayside.plans import csv_reading
from quayside.plans.common_sql import FILES, build_query
from quayside.plans.csv_reading_sql import CSV_TYPED_SCAN
from quayside.sinks.lake import Lake
from quayside.sinks.parquet_parts import write_part
from quayside.sources import file_splits
from quayside.sources.file_store import FileStore
from quayside.sources.store import DialectDetectingStore
from quayside.sources.tables import read_table
from quayside.workers import TaskFolder
from tests.support.builders import (
    make_df,
    local_path,
    list_parquet_files,
    put_file,
    make_csv_records,
    collect_sorted_rows,
)
from tests.support.compare import run_sql


def read_back(lake, folder):
    return [
        tuple(row.values())
        for row in pq.read_table(local_path(lake, folder)).to_pylist()
    ]


def test_files_read_in_multiple_splits_round_trip(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    notes = [
        (n, f'line\r\n{n},"looks, like",a record\n\n' * (n % 5) + "end")
        for n in range(60)
    ]
    with put_file(tmp_path, "ingest/a/notes [1] é%.csv", "").open(
        "w", newline=""
    ) as file:
        csv.writer(file).writerows([("id", "note"), *notes])
    put_file(
        tmp_path,
        "ingest/a/nested/plain.csv",
        "\ufeffn\r\n\r\n" + "".join(f"{n}\r\n" for n in range(900)) + "900",
    )
    put_file(tmp_path, "ingest/a/cut.csv", 'n,note\n1,"never closed\n2,x\n')
    put_file(tmp_path, "ingest/a/unreadable.gz", "not compressed")
    put_file(tmp_path, "ingest/a/readme.txt", "n\n1\n")
    put_file(tmp_path, "ingest/a/latin.csv", "town\nGenève\n".encode("latin-1"))

    lake = Lake.scratch(session)
    store = FileStore(session, str(tmp_path))
    results = {
        row.object_key: row
        for row in convert_objects(lake, store, store.listing(), "out").collect()
    }
    assert sorted(read_back(lake, results["a/notes [1] é%.csv"].folder)) == notes
    assert sorted(read_back(lake, results["a/nested/plain.csv"].folder)) == [
        (n,) for n in range(901)
    ]
    assert (results["a/cut.csv"].status, results["a/readme.txt"].status) == (
        "bad_csv",
        "not_csv",
    )
    assert results["a/latin.csv"].status == "bad_csv"
    assert len({file.parent for file in list_parquet_files(lake, "out")}) == 2


def test_large_object_is_stored_and_converted_as_part_files(spark, lake, tmp_path):
    df = spark.range(0, 60_000, 1, 3).selectExpr(
        "id",
        "concat(' \"', sha2(string(id), 256), '\\\\ ') AS text",
        "timestamp_ntz'2025-03-09 02:30:00.000001' AS at",
    )
    store = FileStore(spark, str(tmp_path))
    store.put_csv(df, "ingest", "a/big.csv")
    (result,) = convert_objects(lake, store, store.listing(), "out").collect()
    files = list_parquet_files(lake, "out")
    assert (result.object_key, result.n_rows) == ("a/big.csv", 60_000)
    assert df.exceptAll(spark.read.parquet(lake.path(result.folder))).isEmpty()
    assert len(files) > 1
    assert pq.read_metadata(files[0]).row_group(0).column(0).compression == "SNAPPY"


def test_every_file_is_listed_and_either_converted_or_rejected(spark, lake, tmp_path):
    for name in ("sales.10:30.csv", "_b.csv", ".c.csv", "deep/er/still/d.csv"):
        put_file(tmp_path, f"ingest/a/{name}", "n\n1\n")
    put_file(tmp_path, "ingest/a/empty.csv", "")
    store = FileStore(spark, str(tmp_path))
    assert collect_sorted_rows(
        convert_objects(lake, store, store.listing(), "out"), "status", "n_rows"
    ) == [
        ("bad_csv", None),
        *[("converted", 1)] * 4,
    ]
    assert load_by_key(lake, store, "a/sales.10:30.csv").status == "loaded"


def read_in_splits(path, split_bytes):
    """Read each split of a file independently and return the lines in order."""
    file_system, n_quotes, records = LocalFileSystem(), 0, []
    file_info = file_system.get_file_info(str(path))
    file_metadata = {
        "object_id": 1,
        "part_no": 0,
        "path": file_info.path,
        "size": file_info.size,
        "mtime_ns": file_info.mtime_ns,
    }
    for start in range(0, file_info.size, split_bytes):
        split = file_metadata | {
            "start": start,
            "end": min(start + split_bytes, file_info.size),
            "quotes_before": n_quotes,
        }
        records += [
            row
            for batch in file_splits.read_split(file_system, split)
            for row in batch.to_pylist()
        ]
        n_quotes += file_splits.count_quotes(file_system, split)
    assert len({row["record_no"] for row in records}) == len(records)
    return [row["line"] for row in sorted(records, key=lambda row: row["record_no"])]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(["a", "é", ",", "\n", '"', ',"x\ny"', '""'])).map("".join),
    st.integers(1, 9),
)
def test_reading_is_lossless_and_independent_of_split_size(
    tmp_path_factory, text, split_bytes
):
    path = put_file(tmp_path_factory.getbasetemp(), "split.csv", text)
    lines = read_in_splits(path, split_bytes)
    assert lines == read_in_splits(path, 10_000)
    assert "\n".join(lines) == text.removesuffix("\n")


def test_unclosed_quote_stops_at_max_record_size(tmp_path, monkeypatch):
    monkeypatch.setattr(file_splits, "MAX_RECORD_BYTES", 1000)
    header, malformed_line = read_in_splits(
        put_file(tmp_path, "cut.csv", 'n\n"1\n' + "2\n" * 100_000), 50_000
    )
    assert (header, malformed_line) == (
        "n",
        f"{UNPARSEABLE_MARKER}the record at byte 2 is longer than 1000 bytes",
    )


def test_overwritten_file_returns_original_records_or_raises(spark, tmp_path):
    store = FileStore(spark, str(tmp_path))
    records_by_name = {}
    for name, n_rows in [("small", 1), ("large", 200_000)]:
        put_file(tmp_path, f"ingest/{name}", "n\n" + "1\n" * n_rows)
        records_by_name[name] = store.records(
            store.listing().where(f"object_key = '{name}'")
        )
        put_file(tmp_path, f"ingest/{name}", "n\ntext\n")
    assert collect_sorted_rows(records_by_name["small"], "line") == [("1",), ("n",)]
    with pytest.raises(Exception, match="SourceChangedError"):
        records_by_name["large"].count()


def test_tasks_use_session_s3_endpoint_and_credentials(spark):
    # The endpoint and credentials are fake, and no connection is made.
    session = spark.newSession()
    fake_s3_conf = {
        "endpoint": "store.invalid:9000",
        "access.key": "general",
        "bucket.ingest.access.key": "own",
    }
    for name, value in (
        fake_s3_conf | {"secret.key": "not-a-secret", "connection.ssl.enabled": "false"}
    ).items():
        session.conf.set(f"fs.s3a.{name}", value)
    folder = TaskFolder.of(session, "s3a://ingest/lake")
    expected = {
        "endpoint_override": "store.invalid:9000",
        "access_key": "own",
        "secret_key": "not-a-secret",
    }
    assert dict(folder.s3_options) == expected | {"scheme": "http"}
    assert "not-a-secret" not in repr(folder)


def test_store_prevents_path_traversal(spark, tmp_path):
    put_file(tmp_path, "secret/a/x.csv", "n\n1\n")
    put_file(tmp_path, "store/ingest/a/x.csv", "n\n1\n")
    store = FileStore(spark, str(tmp_path / "store"))

    def find_objects(*buckets):
        locations_df = make_df(
            spark,
            [(bucket, "a/x.csv") for bucket in buckets],
            "bucket_name STRING, object_key STRING",
        )
        return store.find(pin(locations_df))

    assert store.records(
        find_objects(
            "../secret", "ingest/../../secret", "*", "s3a://other", "", "absent"
        )
    ).isEmpty()
    assert collect_sorted_rows(store.records(find_objects("ingest")), "line") == [
        ("1",),
        ("n",),
    ]


def test_converted_values_match_sql_typed_scan(spark, lake, odd_dir):
    converted_files = convert_records(
        lake, read_table(spark, odd_dir, "csv_records"), "out"
    ).collect()
    actual = [
        (file.object_id, column_no, value)
        for file in converted_files
        for row in read_back(lake, file.folder)
        for column_no, value in enumerate(row, 1)
        if value is not None
    ]
    expected = [
        (object_id, column_no, next(value for value in values if value is not None))
        for object_id, _, column_no, *values in map(
            dict.values, run_sql(CSV_TYPED_SCAN, odd_dir).to_pylist()
        )
    ]
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


DEFAULT_DIALECT = (",", '"', '"')
# Each case is (file lines, expected dialect and column formats, expected rows).
DIALECT_CASES = {
    "titles": (
        [
            "Weekly extract",
            "",
            "printed, by hand",
            "id;price;sold on",
            "1;2,5;31/01/2025",
            "2;3;01/02/2025",
            "3;NULL;",
        ],
        (";", '"', '"', 2, True, ["bigint", "decimal comma", "dd/MM/yyyy"]),
        [(1, 2.5, date(2025, 1, 31)), (2, 3.0, date(2025, 2, 1)), (3, None, None)],
    ),
    "no header": (
        ["1|01/31/2025 09:30|NULL", "2|02/01/2025 10:00:05|it's"],
        ("|", '"', '"', 0, False, ["bigint", "MM/dd/yyyy", "string"]),
        [
            (1, datetime(2025, 1, 31, 9, 30), "NULL"),
            (2, datetime(2025, 2, 1, 10, 0, 5), "it's"),
        ],
    ),
    "single quotes": (
        ["\ufeff'id','note'", "1,'a, b'", "2,'it''s \"so\"'"],
        (",", "'", "'", 0, True, ["bigint", "string"]),
        [(1, "a, b"), (2, 'it\'s "so"')],
    ),
    "backslashes": (
        [
            "id\tnote\tday",
            '1\t"say \\"hi\\"\tnow"\t2025/01/02',
            '2\t"c:\\\\"\t2025/01/03',
        ],
        ("\t", '"', "\\", 0, True, ["bigint", "string", "yyyy/MM/dd"]),
        [(1, 'say "hi"\tnow', date(2025, 1, 2)), (2, "c:\\", date(2025, 1, 3))],
    ),
    "only text": (
        ["name,town", 'Ann,5" disk'],
        (",", '"', '"', 0, True, ["string"] * 2),
        [("Ann", '5" disk')],
    ),
    "one column": (
        ["7", "N/A", "9"],
        (",", '"', '"', 0, False, ["bigint"]),
        [(7,), (9,), (None,)],
    ),
    "header alone": (["a;b"], (";", '"', '"', 0, True, ["string"] * 2), []),
    **{
        f"{n} narrow lines": (
            ["id,v", *["1,2"] * (n - 1), *["1,2,3"] * 30],
            (*DEFAULT_DIALECT, 0, False, ["bigint"] * 3),
            None,
        )
        for n in (1, 20, 21)
    },
    **{
        f"{n} titles": (
            ["Printed, by hand"] * n + ["a,b,c", "1,2,3"],
            (*DEFAULT_DIALECT, n, True, ["bigint"] * 3),
            [(1, 2, 3)],
        )
        for n in (1, 20, 21, 90)
    },
    "a column above": (
        ["name", "Ann Lee", "a,b", "1,2", "3,4"],
        (*DEFAULT_DIALECT, 0, True, ["bigint"] * 2),
        None,
    ),
    "a word above": (
        ["Report", "-----", "a,b", "1,2"],
        (*DEFAULT_DIALECT, 2, True, ["bigint"] * 2),
        [(1, 2)],
    ),
    "punctuation": (
        ["remark", "fine", "good; thanks", "late; cold", "ok; warm"],
        (*DEFAULT_DIALECT, 0, True, ["string"]),
        [("fine",), ("good; thanks",), ("late; cold",), ("ok; warm",)],
    ),
    "spaced": (
        ["a; b", "1; x", "2; y"],
        (";", '"', '"', 0, True, ["bigint", "string"]),
        [(1, " x"), (2, " y")],
    ),
    "unreadable": (
        ["a", "b", f"{UNPARSEABLE_MARKER}not UTF-8"],
        (*DEFAULT_DIALECT, 0, True, ["string"]),
        None,
    ),
    "ragged": (
        ["a,b", "1,2", "3,4", "5"],
        (",", '"', '"', 0, True, ["bigint"] * 2),
        None,
    ),
}


@pytest.fixture(scope="module")
def guessed_files(spark):
    lake = Lake.scratch(spark)
    records_df = make_csv_records(spark, *(case[0] for case in DIALECT_CASES.values()))
    detected = dialects.guess_dialects(records_df)
    converted_df = convert_records(
        lake, dialects.standardise(records_df, detected), "out"
    )
    files = (
        detected.rows.join(converted_df, "object_id", "left")
        .orderBy("object_id")
        .collect()
    )
    return {
        name: (file, file.folder and read_back(lake, file.folder))
        for name, file in zip(DIALECT_CASES, files)
    }


@pytest.mark.parametrize("case", DIALECT_CASES)
def test_file_loads_with_detected_dialect(guessed_files, case):
    (file, rows), (_, expected_dialect, expected_rows) = (
        guessed_files[case],
        DIALECT_CASES[case],
    )
    actual_dialect = (
        file.delimiter,
        file.quote,
        file.escape,
        file.n_title_lines,
        file.has_header,
        file.column_formats,
    )
    assert actual_dialect == expected_dialect
    assert (rows and sorted(rows, key=repr)) == expected_rows


def test_load_by_key_reads_local_file_through_dialect_detecting_store(
    spark, lake, tmp_path
):
    put_file(
        tmp_path,
        "ingest/a/sales.csv",
        "Weekly extract\r\nsold on;price\r\n31/01/2025;2,5\r\n",
    )
    store = DialectDetectingStore(
        spark, FileStore(spark, str(tmp_path)), lake.path("titles")
    )
    outcome = load_by_key(lake, store, "a/sales.csv", debug=True)
    assert collect_sorted_rows(store.skipped_titles(), "line") == [("Weekly extract",)]
    assert collect_sorted_rows(
        lake.table(outcome.target_table), "sold_on", "price"
    ) == [(date(2025, 1, 31), 2.5)]
    assert outcome.staging_kept
    assert len(list_parquet_files(lake, "loading/ingest/a")) == 1


def test_write_part_is_idempotent(tmp_path):
    batch = pa.record_batch(
        {
            "plain_line": ["0,skipped", "1,a", None],
            "quoted_fields": [[], [], ["2", "b,c"]],
        }
    )
    target = {
        "folders": ["f"],
        "delimiter": ",",
        "column_names": ["n", "t"],
        "column_types": ["bigint", "string"],
    }
    for _ in range(2):
        write_part(TaskFolder(f"file:{tmp_path}"), target, 0, [batch.slice(1)])
    assert pq.read_table(tmp_path / "f").to_pylist() == [
        {"n": 1, "t": "a"},
        {"n": 2, "t": "b,c"},
    ]


def test_dialect_detection_matches_default_parsing_for_valid_files(spark, sample_dir):
    select_sql = "SELECT object_id, delimiter, len(header), n_rows FROM sound JOIN headers USING (object_id)"
    valid_files = {
        tuple(row.values())
        for row in run_sql(build_query(FILES, select_sql), sample_dir).to_pylist()
    }
    detected_df = csv_reading.csv_full_dialect_detection(spark, sample_dir).where(
        "status = 'converted'"
    )
    assert detected_df.where("source = 'partner' AND n_title_lines > 20").count() > 0
    assert valid_files < set(
        collect_sorted_rows(
            detected_df, "object_id", "delimiter", "n_columns", "n_rows"
        )
    )
