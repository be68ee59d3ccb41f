"""Tests that skipping typical records does not affect inferred types or file validity. Some records are deliberately malformed."""

import calendar
import re
from itertools import product

import pytest

from quayside.functions.spelling import STRICT_TYPE_PATTERNS
from quayside.operators.csv_files import read_headers
from quayside.operators.inference import infer_schemas, infer_types
from quayside.operators.pinning import checkpoint
from quayside.sources.tables import SCHEMAS

FIELDS = [
    "",
    '""',
    "tRUE",
    "0",
    "-0",
    "007",
    "-12",
    '"12"',
    "9" * 15,
    "9" * 16,
    "9" * 19,
    "1.5",
    "1.",
    "1e3",
    "1e999",
]
FIELDS += [
    "2024-02-29",
    "2023-02-29",
    "2024-04-31",
    "0000-01-01",
    "2024-12-31",
    "2024-12-31T23:59:59.5",
]
FIELDS += ["2024-12-31 24:00:00", "1 ", "1\n", "٣", "a@b", '"a@""\n"', 'a"b', "é"]


def make_csv_records(spark, files):
    rows = [
        (object_id, record_no, line)
        for object_id, lines in enumerate(files)
        for record_no, line in enumerate(lines)
    ]
    return checkpoint(spark.createDataFrame(rows, SCHEMAS["csv_records"]).coalesce(3))


def collect_schemas(files_df):
    return {
        row.object_id: (row.column_names, row.column_types)
        for row in files_df.collect()
    }


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_pattern_based_inference_matches_per_cell_inference_for_all_field_pairs(
    request, session
):
    files = [
        [
            line.replace("@", delimiter)
            for line in (
                template.format("x"),
                template.format(first),
                template.format(last),
            )
        ]
        for first, last in product(FIELDS, FIELDS)
        for template, delimiter in [("{}", ","), ("{}@1", "|"), ("y@{}", "\t")]
    ]
    records_df = make_csv_records(
        request.getfixturevalue(session), [*files, ["alone"], ['a"', "1"]]
    )
    expected = collect_schemas(infer_schemas(records_df, read_headers(records_df)))
    assert len(files) / 2 < len(expected) < len(files)
    assert collect_schemas(infer_types(records_df, min_pattern_records=0)) == expected


@pytest.mark.parametrize("n_columns", [256, 600])
def test_detects_type_mismatch_in_last_column_of_wide_sparse_record(spark, n_columns):
    header = ",".join(f"c{i}" for i in range(n_columns))
    records_df = make_csv_records(
        spark, [[header, "," * (n_columns - 1) + "1.5", "a," * (n_columns - 1) + "1"]]
    )
    (file,) = infer_types(records_df, min_pattern_records=0).collect()
    assert file.column_types == ["string"] * (n_columns - 1) + ["double"]


def test_strict_date_pattern_matches_exactly_the_days_valid_in_every_year():
    month_days = product(range(100), range(100))
    matched = {
        month_day
        for month_day in month_days
        if re.fullmatch(
            STRICT_TYPE_PATTERNS["date"], "2024-{:02}-{:02}".format(*month_day)
        )
    }
    assert matched == {
        (month, day + 1)
        for month in range(1, 13)
        for day in range(calendar.monthrange(2023, month)[1])
    }
