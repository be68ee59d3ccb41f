"""Table-driven and property-based tests for column expressions."""

import csv
import io
import re
from datetime import date, datetime, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.functions import csv_text, names, paths, spelling, strict_json, times
from quayside.operators.column_types import normalise_types
from tests.support.builders import make_df

# Each Hypothesis example runs a Spark job, so batch many cases into a few examples.
few_large_examples = settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
number_like_strings = st.from_regex(
    r"-?[0-9]{1,20}(\.[0-9]{0,3})?(e-?[0-9]{1,3})?", fullmatch=True
)
timestamp_like_strings = st.from_regex(
    r"[0-2]024-[01][0-9]-[0-3][0-9]( 2[34]:00:00)?", fullmatch=True
)
colliding_field_names = st.sampled_from(
    ["a", "A", "a_2", "a 3", "a_2_2", "", "%", "col_2", None]
)


def evaluate(spark, expression, inputs, input_type="STRING"):
    rows = (
        make_df(spark, list(enumerate(inputs)), f"n INT, x {input_type}")
        .select("n", expression)
        .collect()
    )
    return [value for _, value in sorted(rows, key=lambda row: row.n)]


def assert_cases(spark, expression, cases):
    assert dict(zip(cases, evaluate(spark, expression, list(cases)))) == cases


def test_narrowest_type_is_lossless(spark):
    values_by_type = {
        "boolean": ["true", "FALSE"],
        "bigint": [
            "0",
            "-12",
            "3000000000",
            "9223372036854775807",
            "-9223372036854775808",
        ],
        "double": ["1.5", "-0.25", "1e3", "123456789012345.5"],
        "date": ["2024-02-29", "0001-01-01"],
        "timestamp_ntz": ["2024-01-02 03:04:05", "2024-01-02T03:04:05.123456"],
        "string": [
            *[
                None,
                "007",
                "+1",
                " 1",
                "1\n",
                "1.",
                "1d",
                "NaN",
                "1e999",
                "99999999999999999999",
                "1234567890123456.5",
            ],
            *[
                "12:30:00",
                "31/01/2024",
                "2023-02-29",
                "0000-01-01",
                "2024-01-02 24:00:00",
                "2024-01-02T03:04:05Z",
                "t",
            ],
        ],
    }
    cases = {
        value: sql_type
        for sql_type, values in values_by_type.items()
        for value in values
    }
    assert_cases(spark, spelling.narrowest_type(spelling.infer_type_mask("x")), cases)


@few_large_examples
@given(st.lists(number_like_strings | timestamp_like_strings, min_size=60))
def test_type_mask_matches_strict_casts(spark, values):
    castable_bits = (
        F.when(spelling.cast_if_fits(F.col("x"), sql_type).isNotNull(), bit).otherwise(
            0
        )
        for sql_type, bit in spelling.TYPE_BITS.items()
    )
    assert all(
        evaluate(spark, sum(castable_bits) == spelling.infer_type_mask("x"), values)
    )


@few_large_examples
@given(
    st.sampled_from(list(csv_text.DELIMITERS.values())),
    st.lists(
        st.lists(st.text(',;|\t"\r\n\\@ aé🙂', max_size=6), min_size=2, max_size=5),
        min_size=40,
    ),
)
def test_csv_records_round_trip(spark, delimiter, records):
    def to_csv_line(values):
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=delimiter).writerow(values)
        return buffer.getvalue().removesuffix("\r\n")

    parsed = evaluate(
        spark,
        csv_text.values(csv_text.tokens(F.col("x"), F.lit(delimiter))),
        list(map(to_csv_line, records)),
    )
    assert parsed == [[value or None for value in values] for values in records]


def test_malformed_records_tokenise_to_null(spark):
    # The records are synthetic and deliberately malformed.
    malformed_lines = [
        'a"b,c',
        '"a"b,c',
        '"open,c',
        "a\nb,c",
        "a,b\r",
        ' "a",b',
        '"a" ,b',
        '"""',
    ]
    assert_cases(
        spark, csv_text.tokens(F.col("x"), F.lit(",")), dict.fromkeys(malformed_lines)
    )


def test_large_fields_and_records_parse_without_truncation(spark):
    value = 'a"b,\n' * 200_000
    lines = [
        '1,"' + value.replace('"', '""') + '"',
        '"a",' * 50_000 + "z",
        '"' + value.replace('"', '""'),
    ]
    parsed = evaluate(
        spark, csv_text.values(csv_text.tokens(F.col("x"), F.lit(","))), lines
    )
    assert parsed == [["1", value], ["a"] * 50_000 + ["z"], None]


def test_detects_most_frequent_delimiter_outside_quotes(spark):
    cases = {
        "a": ",",
        "a;b,c": ",",
        "a;b|c": ";",
        '"a,b,c"|d': "|",
        "a\tb\tc,d": "\t",
        '"a;b': ";",
    }
    assert_cases(spark, csv_text.detect_delimiter(F.col("x")), cases)


def test_name_sanitisation_rules(spark):
    cases = {
        "Order ID": ["Order_ID", "Order_ID"],
        "price (GBP)": ["price_GBP", "price__GBP"],
        "__a__b__": ["a_b", "a__b"],
        "ok🙂too": ["ok_too", "ok_too"],
        "%%": ["", ""],
    }
    assert_cases(
        spark, F.array(names.sanitise("x"), names.sanitise_per_character("x")), cases
    )


@few_large_examples
@given(st.lists(st.lists(colliding_field_names, min_size=1), min_size=30))
def test_column_names_are_unique_and_stable(spark, headers):
    def brute_force_names(header):
        used_names = []
        for position, field in enumerate(header, 1):
            base_name = (
                re.sub("[^A-Za-z0-9]+", "_", field or "").strip("_")
                or f"col_{position}"
            )
            candidates = [
                base_name,
                *(f"{base_name}_{n}" for n in range(2, len(header) + 2)),
            ]
            used_names.append(
                next(
                    name
                    for name in candidates
                    if name.lower() not in map(str.lower, used_names)
                )
            )
        return used_names

    expected = list(map(brute_force_names, headers))
    assert (
        evaluate(spark, names.column_names("x"), headers + expected, "ARRAY<STRING>")
        == expected + expected
    )


def test_object_keys_are_url_decoded_once(spark):
    cases = {
        "a%2Fb+c": "a/b c",
        "%c3%A9%252F": "é%2F",
        "%FF": "\ufffd",
        "100%": None,
        "%+1": None,
        "%zz": None,
    }
    assert_cases(spark, paths.decode_key(F.col("x")), cases)


def test_json_is_parsed_strictly(spark):
    # The documents are synthetic, and most are deliberately malformed.
    cases = {
        ' {"a": {"b": "text"}, "other": [1]}\n': "text",
        '{"a": {"b": "old", "b": "new"}}': "new",
        '{"a": {"b": "text"}, "c": "no object"}': "text",
        **dict.fromkeys(
            [
                '{"a": {"b": 7}}',
                '{"a": {"B": "x"}}',
                '{"a": "x"}',
                "{'a': {'b': 'x'}}",
                "",
                "null",
                None,
            ]
        ),
        **dict.fromkeys(
            '{"a": {"b": "x"}' + suffix
            for suffix in ["", "} x", "}}", "}]}", "},{}", ",}"]
        ),
        **dict.fromkeys(
            '{"a": {"b": "x"}}' + injection
            for injection in ['],"x":[1', '],"is_whole":true} x', ",{}]} x"]
        ),
        '{}],"documents":[{},{"a": {"b": "x"}}': None,
    }
    df = make_df(spark, [(text,) for text in cases], "x STRING")
    parsed_df = strict_json.with_parsed_json(
        df, "x", "STRUCT<a: STRUCT<b: VARIANT>, c: STRUCT<d: VARIANT>>", "doc"
    )
    assert (
        dict(parsed_df.select("x", strict_json.get_typed_field("doc.a.b")).collect())
        == cases
    )


def test_timestamp_conversion_ignores_session_time_zone(strained_spark):
    dst_transitions = [datetime(2025, 3, 9, 2, 30, 0, 1), datetime(2025, 11, 2, 6, 30)]
    timestamps = [*dst_transitions, datetime(1969, 12, 31, 23, 59), datetime.max]
    micros = [(ts - datetime(1970, 1, 1)) // datetime.resolution for ts in timestamps]
    assert (
        evaluate(
            strained_spark, times.epoch_micros(F.col("x")), timestamps, "TIMESTAMP_NTZ"
        )
        == micros
    )
    assert (
        evaluate(
            strained_spark,
            times.to_utc_timestamp_ntz(F.timestamp_micros("x")),
            micros,
            "BIGINT",
        )
        == timestamps
    )


def test_normalise_types_is_idempotent(strained_spark):
    schema = (
        "`a.b` TINYINT, at TIMESTAMP, day DATE, tags MAP<STRING, INT>, bytes BINARY"
    )
    row = (
        1,
        datetime(2025, 11, 2, 6, 30, tzinfo=timezone.utc),
        date(2025, 1, 2),
        {"k": 1},
        b"\xff",
    )
    df = make_df(strained_spark, [row, (None,) * 5], schema).withColumn(
        "tiny", F.expr("0.000000001BD")
    )
    normalised_df = normalise_types(df)
    assert [tuple(row) for row in normalised_df.collect()] == [
        (
            1,
            datetime(2025, 11, 2, 6, 30),
            date(2025, 1, 2),
            '{"k":1}',
            "FF",
            "0.000000001",
        ),
        (None, None, None, None, None, "0.000000001"),
    ]
    assert normalise_types(normalised_df).collect() == normalised_df.collect()
