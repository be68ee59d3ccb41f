"""Operators for inferring the dialect of CSV files that have no read options and rewriting them as standard CSV.

Dialects are inferred by a vote over all the lines of a file. The output records are comma-delimited with double
quotes, a header and ISO dates, so every other job can load them unchanged.

Only lines that look like titles are dropped. If the leading lines form a separate table, the file is marked ragged.
A delimiter followed by a space may just be punctuation, so it is weighted lower than a "tight" one with no space.

Per-line and per-cell expressions are kept small and avoid lambdas. Spark evaluates lambdas in interpreted mode, and
the JVM does not JIT-compile generated methods larger than 8,000 bytes. Either makes a pass several times slower.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions import csv_text, spelling
from quayside.functions.evaluation import add_columns_without_pushdown
from quayside.operators.blocks import is_partitioned_by_block, join_files
from quayside.operators.pinning import MaterializedFrame, pin
from quayside.operators.thinning import select_representative_lines

# Strings treated as null in columns whose other values have a non-string type.
NULL_MARKERS = ["NULL", "null", "NA", "N/A", "\\N"]
# Leading lines are not titles if any is data, or if a single word plus other text could be a header and its values.
_LOOKS_LIKE_A_TABLE = (
    "bool_or(kind = 'data') OR bool_or(kind = 'word') AND count_if(kind <> 'mark') > 1"
)

# These patterns behave identically in Java regex and RE2. Year zero is excluded.
_MONTH = "0[1-9]|1[0-2]"
_YEAR = r"[1-9]\d\d\d|0[1-9]\d\d|00[1-9]\d|000[1-9]"
_FOURS = "(?:0[48]|[2468][048]|[13579][26])"
_MINUTES = r"[ T](?:[01]\d|2[0-3]):[0-5]\d"
_SECONDS = r":[0-5]\d(?:\.\d{1,6})?"
_INTEGER = r"-?(?:0|[1-9]\d{0,14})"
_BOOLEAN = "(?i:true|false)"
_NULL = "|".join(map(re.escape, ["", *NULL_MARKERS]))
# (day, month, year) patterns that together match exactly the valid calendar dates.
_CALENDAR = [
    (r"0[1-9]|1\d|2[0-8]", _MONTH, _YEAR),
    ("29|30", "0[13-9]|1[0-2]", _YEAR),
    ("31", "0[13578]|1[02]", _YEAR),
    ("29", "02", rf"\d\d{_FOURS}|{_FOURS}00"),
]


@dataclass(frozen=True)
class _QuoteStyle:
    """A quote character and the character that escapes it inside a quoted field."""

    quote: str
    escape: str

    @property
    def _after_opening(self) -> str:
        q = self.quote
        content = f"[^{q}]+|{q}{q}" if self.escape == q else rf"[^{q}\\]+|\\(?s:.)"
        return f"(?:{content})*+{q}"

    @property
    def any_field(self) -> str:
        """Regex for one field, with ``@`` for the delimiter. Quotes are literal unless they enclose the whole field."""
        return f"{self.quote}{self._after_opening}|[^@]*+"

    def outside_quotes(self, line: Column) -> Column:
        """Return the line with its quoted fields removed."""
        q = self.quote
        non_delimiter = f"[^{''.join(csv_text.DELIMITERS.values())}]"
        stripped = F.regexp_replace(
            line,
            f"{q}(?<!{non_delimiter}{q}){self._after_opening}(?!{non_delimiter})",
            "",
        )
        return F.when(line.contains(q), stripped).otherwise(line)

    def unquoted(self, token: Column) -> Column:
        """Return the unescaped value of a quoted field, or null if the token is not quoted."""
        q = self.quote
        inner = F.substring(token, 2, F.length(token) - 2)
        if self.escape == q:
            value = F.replace(inner, F.lit(q + q), F.lit(q))
        else:
            value = F.when(
                token.contains(self.escape),
                F.regexp_replace(inner, r"\\((?s:.))", "$1"),
            ).otherwise(inner)
        return F.when(spelling.matches_fully(token, q + self._after_opening), value)


@dataclass(frozen=True)
class _LocaleFormat:
    """A locale-specific format: a regex for its ``valid`` values and a substitution to the standard format."""

    name: str
    valid: str
    pattern: str
    replacement: str

    def standardised(self, text: Column) -> Column:
        rewritten = F.regexp_replace(text, rf"\A{self.pattern}", self.replacement)
        with_seconds = F.regexp_replace(rewritten, r"[ T][0-9]{2}:[0-9]{2}\z", "$0:00")
        return F.when(text.contains(":"), with_seconds).otherwise(rewritten)


def _build_date_pattern(
    layout: str,
    time: str = f"(?:{_MINUTES}(?:{_SECONDS})?)?",
    calendar: list[tuple] = _CALENDAR,
) -> str:
    """Build a regex for ``calendar`` dates in a ``layout`` of ``{d}``, ``{m}`` and ``{y}``, followed by ``time``."""
    date_patterns = (
        layout.format(d=f"(?:{d})", m=f"(?:{m})", y=f"(?:{y})") for d, m, y in calendar
    )
    return f"(?:{'|'.join(date_patterns)}){time}"


# Candidates in tie-break order. A date may be followed by a time, with or without seconds.
_QUOTINGS = [
    _QuoteStyle('"', '"'),
    _QuoteStyle('"', "\\"),
    _QuoteStyle("'", "'"),
    _QuoteStyle("'", "\\"),
]
_FORMATS = [
    _LocaleFormat(
        "yyyy-MM-dd HH:mm",
        _build_date_pattern("{y}-{m}-{d}"),
        "([0-9]{4})-([0-9]{2})-([0-9]{2})",
        "$0",
    ),
    _LocaleFormat(
        "yyyy/MM/dd",
        _build_date_pattern("{y}/{m}/{d}"),
        "([0-9]{4})/([0-9]{2})/([0-9]{2})",
        "$1-$2-$3",
    ),
    _LocaleFormat(
        "dd/MM/yyyy",
        _build_date_pattern("{d}/{m}/{y}"),
        "([0-9]{2})/([0-9]{2})/([0-9]{4})",
        "$3-$2-$1",
    ),
    _LocaleFormat(
        "MM/dd/yyyy",
        _build_date_pattern("{m}/{d}/{y}"),
        "([0-9]{2})/([0-9]{2})/([0-9]{4})",
        "$3-$1-$2",
    ),
    _LocaleFormat(
        "dd-MM-yyyy",
        _build_date_pattern("{d}-{m}-{y}"),
        "([0-9]{2})-([0-9]{2})-([0-9]{4})",
        "$3-$2-$1",
    ),
    _LocaleFormat(
        "MM-dd-yyyy",
        _build_date_pattern("{m}-{d}-{y}"),
        "([0-9]{2})-([0-9]{2})-([0-9]{4})",
        "$3-$1-$2",
    ),
    _LocaleFormat(
        "dd.MM.yyyy",
        _build_date_pattern(r"{d}\.{m}\.{y}"),
        r"([0-9]{2})\.([0-9]{2})\.([0-9]{4})",
        "$3-$2-$1",
    ),
    _LocaleFormat(
        "decimal comma", rf"{_INTEGER},\d+", r"(-?[0-9]++),([0-9]++)\z", "$1.$2"
    ),
]

# A value's format bitmask has one bit per standard type narrower than ``string``, then one per locale format.
_FORMAT_NAMES = [*list(spelling.TYPE_BITS)[:-1], *(fmt.name for fmt in _FORMATS)]
_N_STANDARD_FORMATS = len(_FORMAT_NAMES) - len(_FORMATS)
_FORMAT_BITS = {name: 1 << index for index, name in enumerate(_FORMAT_NAMES)}
_ANY_FORMAT = sum(_FORMAT_BITS.values())

# Pre-filter: a value that does not match this regex matches no format, even after backslash unescaping.
_MAY_BE_TYPED = (
    rf"""{_NULL}|{_BOOLEAN}|-?(?:0|[1-9]\d{{0,18}})(?:[.,]\d+)?(?:[eE][+-]?\d+)?"""
)
_MAY_BE_TYPED += r"""|\d\d(?:\d\d)?[-/.]\d\d[-/.][\d T:.]+|[^"']*\\[^"']*"""
# Equivalence classes: values with the same first matching pattern share a format mask under any quote style.
_ALIKE = [
    _INTEGER,
    rf"{_INTEGER}\.\d+",
    _build_date_pattern("{y}-{m}-{d}", _MINUTES + _SECONDS),
    _build_date_pattern("{y}-{m}-{d}", ""),
    _BOOLEAN,
    *(
        _build_date_pattern(layout, calendar=[(_MONTH, _MONTH, _YEAR)])
        for layout in ("{d}/{m}/{y}", "{d}-{m}-{y}")
    ),
    *(fmt.valid for fmt in _FORMATS),
]


def _select_by_index(index: Column, options: list[Column]) -> Column:
    return F.coalesce(*(F.when(index == i, option) for i, option in enumerate(options)))


def _prepare_lines(records: DataFrame) -> DataFrame:
    line = F.col("line")
    text = F.when(line.startswith("\ufeff"), csv_text.strip_bom(line)).otherwise(line)
    return add_columns_without_pushdown(records.where(line != ""), text=text).drop(
        "line"
    )


def _count_line_shapes(lines: DataFrame) -> DataFrame:
    """Compute ``n_lines``, ``first_no`` and ``last_no`` per file, ``quoting`` and line shape.

    A shape consists of the delimiter ``counts`` outside quotes, whether any delimiter ``is_tight``, and whether any
    field ``is_quoted``. Most quote styles strip a line to the same text, so each distinct result is counted only once.
    """
    text, stripped = F.col("text"), F.col("bare")
    variants = {
        f"bare_{i}": style.outside_quotes(text) for i, style in enumerate(_QUOTINGS)
    }
    has_quotes = text.contains('"') | text.contains("'")
    distinct_variants = F.when(
        has_quotes, F.array_distinct(F.array(*variants))
    ).otherwise(F.array(text))
    quoting_mask = sum(
        F.when(stripped == F.col(name), 1 << i).otherwise(0)
        for i, name in enumerate(variants)
    )
    shape_columns = [
        *(
            F.when(
                stripped.contains(delimiter),
                csv_text.count_occurrences(stripped, F.lit(delimiter)),
            )
            .otherwise(0)
            .alias(name)
            for name, delimiter in csv_text.DELIMITERS.items()
        ),
        stripped.rlike(f"[{''.join(csv_text.DELIMITERS.values())}](?! )").alias(
            "is_tight"
        ),
        (stripped != text).alias("is_quoted"),
    ]
    return (
        lines.withColumns(variants)
        .withColumn("bare", F.explode(distinct_variants))
        .groupBy("object_id", quoting_mask.alias("quotings"), *shape_columns)
        .agg(
            F.expr("count(1) AS n_lines"),
            F.expr("min(record_no) AS first_no"),
            F.expr("max(record_no) AS last_no"),
        )
        .withColumn("counts", F.array(*csv_text.DELIMITERS))
        .withColumn("quoting", F.explode(F.lit(list(range(len(_QUOTINGS))))))
        .where("bit_get(quotings, quoting) = 1")
    )


def _infer_structure(lines: DataFrame) -> DataFrame:
    """Infer each file's best-scoring quote style, delimiter and column count, and the record where its table starts.

    Lines with quoted fields count double for their quote style, and higher column counts score higher. A line with
    no tight delimiter also votes for a single column starting at the top of the file, with at least the score it
    gives two columns. Such lines score zero if they all precede a table.
    """
    table_start = F.expr("IF(is_tight AND last_no > first_no, first_no, NULL)")
    votes = (
        _count_line_shapes(lines)
        .selectExpr("*", "posexplode(counts) AS (candidate, n)")
        .where("n > 0 OR NOT is_tight")
        .groupBy("object_id", "quoting", "candidate", F.expr("n + 1 AS n_columns"))
        .agg(
            F.expr("sum(IF(is_quoted, 2, 1) * n_lines) AS weight"),
            F.expr("bool_or(is_tight) AS is_tight"),
            F.expr("min(first_no) AS first_no"),
            F.expr("max(last_no) AS last_no"),
        )
        .withColumn(
            "table_no", F.min(table_start).over(Window.partitionBy("object_id"))
        )
    )
    score = """weight * CASE WHEN NOT is_tight AND last_no < table_no THEN 0
                             WHEN NOT is_tight AND n_columns = 2 THEN 1 / 2
                             ELSE n_columns / (n_columns + 1) END"""
    best = f"""max_by(struct(quoting, candidate, n_columns, first_no),
                      struct({score}, -quoting, n_columns > 1, -candidate, n_columns)) AS best"""
    delimiter = F.get(
        F.lit(list(csv_text.DELIMITERS.values())), F.col("best.candidate")
    ).alias("delimiter")
    quote = F.get(
        F.lit([style.quote for style in _QUOTINGS]), F.col("best.quoting")
    ).alias("quote")
    first_no = F.expr("IF(best.n_columns = 1, file_start, best.first_no) AS first_no")
    return (
        votes.groupBy("object_id")
        .agg(F.expr(best), F.min("first_no").alias("file_start"))
        .select(
            "object_id", delimiter, "best.quoting", "best.n_columns", first_no, quote
        )
    )


def _classify_leading_line(text: Column, delimiter: Column) -> Column:
    """Classify a leading line as ``data`` (fields or a value), ``word``, ``sentence`` or ``mark`` (comment or symbols)."""
    has_fields = F.replace(
        F.rtrim(text, delimiter), F.concat(delimiter, F.lit(" "))
    ).contains(delimiter)
    has_letter = text.rlike(r"\p{L}")
    return (
        F.when(
            has_fields
            | text.rlike("[0-9]") & ~has_letter
            | text.startswith(csv_text.UNPARSEABLE_MARKER),
            "data",
        )
        .when(text.startswith("#") | ~has_letter, "mark")
        .when(text.rlike(r"\S\s++\S"), "sentence")
        .otherwise("word")
    )


def _tokens(text: Column) -> Column:
    """Split a line into tokens using its file's ``delimiter``, ``quoting`` and ``quote``, preserving the quotes."""
    delimiter = F.col("delimiter")
    escaped_delimiter = F.concat(F.lit("\\"), delimiter)
    template = F.get(F.lit([f"({style.any_field})@" for style in _QUOTINGS]), "quoting")
    quoted_tokens = F.regexp_extract_all(
        F.concat(text, delimiter), F.replace(template, F.lit("@"), escaped_delimiter)
    )
    return F.when(text.contains(F.col("quote")), quoted_tokens).otherwise(
        F.split(text, escaped_delimiter)
    )


def _token_value(token: Column) -> Column:
    """Return the unquoted value of a token from :func:`_tokens`."""
    unquoted = _select_by_index(
        F.col("quoting"), [style.unquoted(token) for style in _QUOTINGS]
    )
    return F.coalesce(F.when(token.startswith(F.col("quote")), unquoted), token)


def _is_well_formed(text: Column, n_fields: Column) -> Column:
    return (n_fields == F.col("n_columns")) & ~text.startswith(
        csv_text.UNPARSEABLE_MARKER
    )


def _format_mask(value: Column, standard_mask: Column) -> Column:
    """The formats that a value fits. An integer also fits a decimal comma, and a full time one without seconds."""

    def bits_for(*names: str) -> int:
        return sum(_FORMAT_BITS[name] for name in names)

    def implied_bit(locale_format: str, sql_type: str) -> Column:
        return F.when(
            standard_mask.bitwiseAND(bits_for(sql_type)) != 0, bits_for(locale_format)
        ).otherwise(0)

    typed_bits = standard_mask - spelling.TYPE_BITS["string"]
    locale_bits = sum(
        F.when(spelling.matches_fully(value, fmt.valid), bits_for(fmt.name)).otherwise(
            0
        )
        for fmt in _FORMATS
    )
    return (
        F.when(value.isin("", *NULL_MARKERS), _ANY_FORMAT)
        .when(
            typed_bits != 0,
            typed_bits
            + implied_bit("decimal comma", "bigint")
            + implied_bit("yyyy-MM-dd HH:mm", "timestamp_ntz"),
        )
        .when(value.rlike(r"\A-?[0-9]++[-/.,][0-9]"), locale_bits)
        .otherwise(0)
    )


def guess_dialects(records: DataFrame) -> MaterializedFrame:
    """Infer each file's ``delimiter``, ``quote``, ``escape``, ``n_title_lines``, ``has_header`` and ``column_formats``.

    Lines before the first line of the best-scoring shape are titles. If they look like data, the file has no titles
    and is flagged ``is_ragged``. That first line is treated as a header unless it has typed values that each match
    the format of the rest of their column.
    """
    lines = _prepare_lines(records)
    text = F.col("text")
    structures = pin(_infer_structure(lines))
    is_leading = F.expr("(offset < 0) IS TRUE")
    representative_lines = select_representative_lines(
        join_files(lines, structures).withColumn(
            "offset", F.expr("record_no - first_no")
        ),
        keep=F.expr("(offset > 0) IS NOT TRUE")
        | text.startswith(csv_text.UNPARSEABLE_MARKER),
        tokens=F.when(text.contains(F.col("quote")), _tokens(text)),
        may_be_typed=_MAY_BE_TYPED,
        alike=_ALIKE,
        carry=["offset", "quoting", "quote", "n_columns"],
    )
    cells = add_columns_without_pushdown(
        representative_lines, tokens=_tokens(text)
    ).select(
        "object_id",
        "quoting",
        "quote",
        "offset",
        F.when(is_leading, _classify_leading_line(text, F.col("delimiter"))).alias(
            "kind"
        ),
        F.posexplode_outer(
            F.when(
                ~is_leading & _is_well_formed(text, F.size("tokens")), F.col("tokens")
            )
        ),
    )
    column_stats = (
        cells.withColumn("value", _token_value(F.col("col")))
        .withColumn("standard_mask", spelling.infer_type_mask("value"))
        .withColumn("mask", _format_mask(F.col("value"), F.col("standard_mask")))
        .groupBy("object_id", "pos")
        .agg(
            F.expr("count_if(offset < 0) AS n_title_lines"),
            F.expr(f"({_LOOKS_LIKE_A_TABLE}) IS TRUE AS is_ragged"),
            F.expr(f"bit_and(IF(offset = 0, mask, {_ANY_FORMAT})) AS head"),
            F.expr(f"bit_and(IF(offset > 0, mask, {_ANY_FORMAT})) AS rest"),
        )
    )
    file_stats = column_stats.groupBy("object_id").agg(
        F.expr("IF(bool_or(is_ragged), 0, sum(n_title_lines)) AS n_title_lines"),
        F.expr("bool_or(is_ragged) AS is_ragged"),
        F.expr(
            f"bool_or(head & rest = 0 AND rest NOT IN (0, {_ANY_FORMAT})) FILTER (WHERE pos >= 0) AS stands_out"
        ),
        F.expr(
            f"bool_or(head & rest <> 0 AND head <> {_ANY_FORMAT}) FILTER (WHERE pos >= 0) AS blends_in"
        ),
        F.expr(
            "sort_array(collect_list(struct(pos, head, rest)) FILTER (WHERE pos >= 0)) AS columns"
        ),
    )
    has_header = F.expr("(stands_out OR NOT blends_in) IS NOT FALSE")

    def resolve_format_name(column: Column) -> Column:
        mask = F.when(has_header, column.rest).otherwise(
            column.rest.bitwiseAND(column.head)
        )
        narrowest_format = F.get(
            F.lit(_FORMAT_NAMES), F.bit_count(mask.bitwiseAND(-mask) - 1)
        )
        return F.when(mask.isin(0, _ANY_FORMAT), "string").otherwise(narrowest_format)

    return pin(
        structures.rows.join(file_stats, "object_id").select(
            *structures.rows.columns,
            F.get(F.lit([style.escape for style in _QUOTINGS]), "quoting").alias(
                "escape"
            ),
            "n_title_lines",
            "is_ragged",
            has_header.alias("has_header"),
            F.transform("columns", resolve_format_name).alias("column_formats"),
        )
    )


def find_title_lines(records: DataFrame, dialects: MaterializedFrame) -> DataFrame:
    """Return the records that :func:`standardise` drops as titles."""
    candidates = join_files(
        records, dialects.where("n_title_lines > 0").select("object_id", "first_no")
    )
    return candidates.where("record_no < first_no AND line <> ''").select(
        "object_id", "record_no", "line"
    )


def _needs_only_delimiter_replacement(text: Column) -> Column:
    """Check whether a line is well-formed and needs no quoting, unquoting or null marker replacement."""
    delimiter = F.col("delimiter")
    special_cases = [
        *(
            text.contains(substring)
            for substring in (F.col("quote"), '"', "\r", "\n", *NULL_MARKERS)
        ),
        *(
            (delimiter != other) & text.contains(other)
            for other in csv_text.DELIMITERS.values()
        ),
    ]
    is_well_formed = _is_well_formed(
        text, csv_text.count_occurrences(text, delimiter) + 1
    )
    return ~reduce(or_, special_cases) & F.is_valid_utf8(text) & is_well_formed


@cache
def _to_standard_csv_line() -> Column:
    """Rewrite ``text`` as standard CSV using its file's dialect and per-column ``format_nos`` (0 for strings)."""
    text = F.col("text")
    delimiter = F.col("delimiter")
    format_nos = F.expr(
        "IF(has_header AND record_no = first_no, array_repeat(0L, n_columns), format_nos)"
    )

    def standardise_field(value: Column, format_no: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
        )
        field = F.when(
            format_no == 0,
            F.when(value.rlike(r'[",;|\t\r\n]'), quoted).otherwise(value),
        )
        field = field.when((value >= min(NULL_MARKERS)) & value.isin(NULL_MARKERS), "")
        field = field.when(format_no <= _N_STANDARD_FORMATS, value)
        for i, fmt in enumerate(_FORMATS, _N_STANDARD_FORMATS + 1):
            field = field.when(format_no == i, fmt.standardised(value))
        return field.otherwise(value)

    def rebuild_line(tokens: Column) -> Column:
        values = F.when(
            text.contains(F.col("quote")), F.transform(tokens, _token_value)
        ).otherwise(tokens)
        fields = F.zip_with(values, format_nos, standardise_field)
        return F.when(
            _is_well_formed(text, F.size(tokens)), F.array_join(fields, ",")
        ).otherwise('"')

    comma_delimited = F.when(delimiter == ",", text).otherwise(
        F.replace(text, delimiter, F.lit(","))
    )
    return (
        F.when(F.col("is_ragged"), '"')
        .when(
            (F.array_max("format_nos") <= _N_STANDARD_FORMATS)
            & _needs_only_delimiter_replacement(text),
            comma_delimited,
        )
        .otherwise(F.transform(F.array(_tokens(text)), rebuild_line)[0])
    )


def standardise(records: DataFrame, dialects: MaterializedFrame) -> DataFrame:
    """Rewrite records as standard CSV, dropping titles and adding missing headers. Ragged records remain malformed."""

    def with_format_nos(files: DataFrame) -> DataFrame:
        format_nos = F.transform(
            "column_formats", lambda name: F.array_position(F.lit(_FORMAT_NAMES), name)
        )
        return files.withColumn("format_nos", format_nos).drop("column_formats")

    table_lines = join_files(
        _prepare_lines(records), dialects.narrowed(with_format_nos)
    ).where("record_no >= first_no")
    block_cols = ["block_no"] if is_partitioned_by_block(records) else []
    header = F.expr(
        "IF(NOT has_header AND record_no = first_no, repeat(',', n_columns - 1), NULL) AS header"
    )
    # Compute the line in a separate projection: a generator containing a lambda runs entirely in interpreted mode.
    rewritten = table_lines.select(
        "object_id",
        "record_no",
        *block_cols,
        _to_standard_csv_line().alias("line"),
        header,
    )
    # Explode any added header from the first record, so block-partitioned records need no second shuffle.
    lines = rewritten.selectExpr(
        "*", "posexplode(IF(header IS NULL, array(line), array(line, header)))"
    )
    # Write a single null field as "", because an empty line would be skipped.
    return lines.selectExpr(
        "object_id",
        "record_no - pos AS record_no",
        """IF(col = '', '""', col) AS line""",
        *block_cols,
    )
