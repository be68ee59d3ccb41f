"""Strict type inference for string values, based on their format.

A cast alone is too lenient for CSV: it reads ``007`` as 7, ``1`` as true, ``2024`` as a date and ``3d`` as
a double. Here a value is compatible with a type only if it is in that type's canonical, lossless format.

A value's compatible types are encoded as a bitmask, so a column's compatible types are the ``bit_and`` of its
masks. This supports map-side partial aggregation and further merging across files, folders and feeds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inferable types and their mask bits, narrowest first.
TYPE_BITS = {
    "boolean": 1,
    "bigint": 2,
    "double": 4,
    "date": 8,
    "timestamp_ntz": 16,
    "string": 32,
}
# Mask for null, and therefore for an all-null column. No non-null value is compatible with every type.
ALL_TYPES_MASK = sum(TYPE_BITS.values())

_DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME_PATTERN = r"[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_TYPE_PATTERNS = {
    "boolean": r"(?i)true|false",
    "bigint": r"-?(?:0|[1-9]\d{0,18})",
    "double": r"-?(?:0|[1-9]\d{0,14})(?:\.\d+)?(?:[eE][+-]?\d+)?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": rf"{_DATE_PATTERN}(?:{_TIME_PATTERN})?",
}

_STRICT_INTEGER_PATTERN = r"-?+(?:[1-9]\d{0,14}+|0)"
_STRICT_DATE_PATTERN = r"(?!0000)\d\d\d\d-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8]|(?<!02-)(?:29|30))|(?:0[13578]|1[02])-31)"
# Common formats that guarantee, without a cast, that a value is valid for the type and every type it can widen to.
STRICT_TYPE_PATTERNS = {
    "boolean": r"(?i:true|false)",
    "bigint": _STRICT_INTEGER_PATTERN,
    "double": rf"{_STRICT_INTEGER_PATTERN}(?:\.\d++)?",
    "date": _STRICT_DATE_PATTERN,
    "timestamp_ntz": rf"{_STRICT_DATE_PATTERN}(?:{_TIME_PATTERN})?",
}


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern, with no allowance for a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def cast_if_fits(text: Column, sql_type: str) -> Column:
    """Cast the text to ``sql_type``, returning null if it is null or incompatible with the type."""
    if sql_type == "string":
        return text
    value = text.try_cast(sql_type)
    if sql_type == "double":
        value = F.when(F.abs(value) < float("inf"), value)
    return F.when(matches_fully(text, _TYPE_PATTERNS[sql_type]), value)


def types_to_mask(*sql_types: str) -> int:
    """Return the bitmask for the given types plus ``string``, which is compatible with every value."""
    return sum(TYPE_BITS[sql_type] for sql_type in {*sql_types, "string"})


def infer_type_mask(text: str) -> Column:
    """Return the bitmask of compatible types for each value in the column named ``text``."""
    return F.expr(_type_mask_sql(text))


def infer_type_masks(array_column: str) -> Column:
    """Apply :func:`infer_type_mask` to each element of the column named ``array_column``."""
    return F.expr(f"transform({array_column}, element -> {_type_mask_sql('element')})")


def _type_mask_sql(text: str) -> str:
    """Build the type mask SQL. It runs on every cell, so cheap checks first select the regex most likely to match."""

    def matches_type(sql_type: str) -> str:
        return rf"{text} RLIKE r'\A(?:{_TYPE_PATTERNS[sql_type]})\z'"

    return rf"""CASE
        WHEN {text} IS NULL THEN {ALL_TYPES_MASK}
        WHEN {text} NOT BETWEEN '-' AND ':' THEN CASE
            WHEN octet_length({text}) IN (4, 5) AND {matches_type("boolean")} THEN {types_to_mask("boolean")}
            ELSE {types_to_mask()} END
        WHEN octet_length({text}) >= 10 AND substr({text}, 5, 1) = '-' AND {matches_type("timestamp_ntz")} THEN CASE
            WHEN try_cast(substr({text}, 1, 10) AS DATE) IS NULL THEN {types_to_mask()}
            WHEN octet_length({text}) = 10 THEN {types_to_mask("date", "timestamp_ntz")}
            ELSE {types_to_mask("timestamp_ntz")} END
        WHEN NOT contains({text}, '.') AND {matches_type("bigint")} THEN CASE
            WHEN octet_length({text}) <= IF(startswith({text}, '-'), 16, 15) THEN {types_to_mask("bigint", "double")}
            WHEN try_cast({text} AS BIGINT) IS NOT NULL THEN {types_to_mask("bigint")}
            ELSE {types_to_mask()} END
        WHEN {matches_type("double")} AND abs(try_cast({text} AS DOUBLE)) < double('Infinity') THEN {types_to_mask("double")}
        ELSE {types_to_mask()} END"""


def narrowest_type_bit(mask: Column) -> Column:
    """Return the bit of the narrowest type in the mask, defaulting to ``string`` for an all-null column."""
    return F.when(mask == ALL_TYPES_MASK, TYPE_BITS["string"]).otherwise(
        mask.bitwiseAND(-mask)
    )


def narrowest_type(mask: Column) -> Column:
    """Return the name of the type selected by :func:`narrowest_type_bit`."""
    return F.get(F.lit(list(TYPE_BITS)), F.bit_count(narrowest_type_bit(mask) - 1))
