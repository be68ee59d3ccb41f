"""Strict, type-checked JSON parsing.

Plain ``from_json`` coerces the number ``7`` into a string field and ignores trailing text after the document. Such
messages and settings are malformed, so this module parses every leaf as a variant whose type can be validated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.evaluation import add_columns_without_pushdown

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "odd",
}


def with_parsed_json(
    df: DataFrame, json_col: str, schema: str, output_col: str
) -> DataFrame:
    """Parse ``json_col`` into the struct ``output_col``, which is null unless the input is exactly one JSON object.

    ``schema`` is a struct type with ``VARIANT`` leaves. Fields that are missing or do not match the schema are SQL
    null, whereas a leaf holding a JSON ``null`` is not.
    """
    # Wrap the input in an array between two sentinels. They hold the input's own digest, so the input cannot forge
    # them, and any attempt to close the array or open another one displaces a sentinel.
    sentinel = F.concat(F.lit('{"_seal":"'), "_seal", F.lit('"}'))
    envelope = F.concat(
        F.lit('{"documents":['),
        sentinel,
        F.lit(","),
        json_col,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    envelope_fields = (
        f"documents: ARRAY<{schema.replace('<', '<_seal: VARIANT, ', 1)}>, odd: STRING"
    )
    df = df.withColumn("_seal", F.md5(json_col))
    # from_json skips unused fields quickly but fails on schema mismatches. Those few rows fall back to a full parse.
    fast_path_df = add_columns_without_pushdown(
        df,
        _quick=F.from_json(
            envelope, f"STRUCT<{envelope_fields}>", _STRICT_JSON_OPTIONS
        ),
    )
    full_parse = F.try_variant_get(
        F.try_parse_json(envelope), "$", f"STRUCT<{envelope_fields}>"
    )
    parsed_df = add_columns_without_pushdown(
        fast_path_df,
        _parsed=F.when(F.isnull("_quick.odd"), F.col("_quick")).otherwise(full_parse),
    )
    sentinels_match = " AND ".join(
        f"try_cast(get(_parsed.documents, {index})._seal AS STRING) = _seal"
        for index in (0, 2)
    )
    document_expr = f"CASE WHEN size(_parsed.documents) = 3 AND {sentinels_match} THEN get(_parsed.documents, 1) END"
    return add_columns_without_pushdown(
        parsed_df, **{output_col: F.expr(document_expr)}
    ).drop("_seal", "_quick", "_parsed")


def get_typed_field(path: str, sql_type: str = "string") -> Column:
    """Return the leaf at ``path`` if its type is ``sql_type`` (``string``, ``boolean`` or ``bigint``), else null."""
    return F.expr(
        f"CASE schema_of_variant({path}) WHEN '{sql_type.upper()}' THEN CAST({path} AS {sql_type}) END"
    )
