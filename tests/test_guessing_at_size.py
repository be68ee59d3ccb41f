"""Tests that dialect detection and small-file writes keep per-line and per-file cost low without missing any value.

The files are synthetic, and some of their values are deliberately corrupted.
"""

import json
import re
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quayside.batch.convert import convert_records
from quayside.operators import blocks, dialects
from quayside.operators.pinning import checkpoint, pin
from quayside.operators.thinning import select_representative_lines
from quayside.sinks import parquet_parts
from quayside.workers import TaskFolder
from tests.support.builders import make_df, make_csv_records, collect_sorted_rows
from tests.test_scaling import count_shuffled_rows

# Each case is (typical column value, single outlier, expected format compatible with both).
OUTLIER_CASES = [
    ("12", "007", "string"),
    ("12", "1.5", "double"),
    ("12", "1,5", "decimal comma"),
    ("12", "N/A", "bigint"),
    ("9223372036854775807", "9223372036854775808", "string"),
    ("1e5", "1e999", "string"),
    ("true", "1", "string"),
    ("", "FALSE", "boolean"),
    ("2024-02-29", "2023-02-29", "string"),
    ("2024-02-29", "2024-02-29 10:00", "yyyy-MM-dd HH:mm"),
    ("2024-02-29", "2024-02-29T10:00:01", "timestamp_ntz"),
    ("2024/01/31 23:59", "2024/01/31 24:00", "string"),
    ("01/02/2025", "13/02/2025", "dd/MM/yyyy"),
    ("01/02/2025", "02/13/2025", "MM/dd/yyyy"),
    ("01-02-2025", "02-29-2000", "MM-dd-yyyy"),
    ("13/02/2025", "02/13/2025", "string"),
    ("29.02.2000", "29.02.1900", "string"),
    ("30.04.0001", "30.04.0000", "string"),
    ("30.04.2025", "31.04.2025", "string"),
]


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_single_outlier_determines_column_format(request, session):
    cases = list(product(OUTLIER_CASES, ["", '"', "'"]))
    files = [
        [
            "n;value",
            *(
                f"{n};{quote}{outlier if n == 25 else typical}{quote}"
                for n in range(40)
            ),
        ]
        for (typical, outlier, _), quote in cases
    ]
    detected = dialects.guess_dialects(
        make_csv_records(request.getfixturevalue(session), *files)
    )
    formats = [
        file.column_formats for file in detected.rows.orderBy("object_id").collect()
    ]
    assert formats == [["bigint", expected] for (_, _, expected), _ in cases]


def test_values_are_unescaped_before_format_inference(spark):
    lines = ["t,a,b", r'"x\",y","1",""', r'"x\",y","NULL","NA"', r'"x\",y","\N","\7"']
    detected = dialects.guess_dialects(make_csv_records(spark, lines).coalesce(1))
    assert collect_sorted_rows(detected.rows, "escape", "column_formats") == [
        ("\\", ["string", "string", "bigint"])
    ]


def test_only_lines_with_new_value_patterns_are_selected(spark):
    representative_rows = [
        (1, "0,a"),
        (1, "1.5,b"),
        (1, "2.5,c"),
        (1, "'3',d"),
        (1, "4,5"),
        (1, "6,e,"),
        (2, "7,f"),
        (1, "9,kept"),
    ]
    redundant_rows = [
        *((1, f"{n},word{n}") for n in range(500)),
        (1, "1.5,g"),
        (1, "'8',h"),
        (1, ","),
        (2, "8,"),
    ]
    lines_df = make_df(
        spark,
        [(*row, ",") for row in representative_rows + redundant_rows],
        "object_id BIGINT, text STRING, delimiter STRING",
    )
    always_keep = F.col("text").endswith("kept")
    tokens = F.lit(None).cast("array<string>")
    selected_df = select_representative_lines(
        lines_df.coalesce(1), always_keep, tokens, r"[\d.]+", [r"\d+"]
    )
    assert collect_sorted_rows(selected_df, "object_id", "text") == sorted(
        representative_rows, key=repr
    )


def test_dialect_detection_codegen_stays_below_jit_method_size_limit(
    spark, monkeypatch, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")

    def explain_and_pin(df):
        df.explain(mode="codegen")
        return pin(df)

    monkeypatch.setattr(dialects, "pin", explain_and_pin)
    dialects.guess_dialects(checkpoint(make_csv_records(session, ["a,b", "1,2"])))
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_detection_and_conversion_do_not_reshuffle_block_partitioned_records(
    spark, lake
):
    lines = [f"{n};x" for n in range(2500)]
    records_df = checkpoint(
        blocks.repartition_by_block(make_csv_records(spark, lines, ["n;t", *lines]), 4)
    )

    def convert():
        standardised_df = checkpoint(
            dialects.standardise(records_df, dialects.guess_dialects(records_df))
        )
        assert collect_sorted_rows(
            convert_records(lake, standardised_df, "out"), "n_rows"
        ) == [(2500,), (2500,)]

    assert max(count_shuffled_rows(spark, convert)) < 100


def test_small_files_with_same_types_are_cast_in_batches_and_written_separately(
    tmp_path, monkeypatch
):
    targets, records, expected = {}, [], {}
    for n in range(200):
        names, types = [f"n{n}", "t"], ["bigint" if n % 2 else "double", "string"]
        targets[n] = json.dumps(
            {
                "folders": [str(n)],
                "delimiter": ",",
                "column_names": names,
                "column_types": types,
            }
        )
        lines = [
            (None, []),
            (f"{n},", []),
            (None, [None, f"{n},b"]),
            (None, ["1", "c"]),
        ][: n % 5 + 1]
        records += [
            {"target_no": n, "plain_line": line, "quoted_fields": fields}
            for line, fields in lines
        ]
        expected[n] = [
            dict(zip(names, row))
            for row in [(n, None), (None, f"{n},b"), (1, "c")][: n % 5]
        ]
    original_typed, calls = parquet_parts._typed, []
    monkeypatch.setattr(
        parquet_parts, "_typed", lambda *args: calls.append(1) or original_typed(*args)
    )
    batches = pa.Table.from_pylist(records).to_batches(205)
    parquet_parts.write_parts(TaskFolder(f"file:{tmp_path}"), targets, 0, iter(batches))
    assert {
        n: pq.read_table(tmp_path / str(n)).to_pylist() for n in targets
    } == expected
    assert len(calls) < 20
