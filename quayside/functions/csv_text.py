"""Column expressions for parsing CSV records with a per-row delimiter.

Spark's CSV reader supports one dialect per scan and silently repairs stray quotes. These expressions take the
delimiter as a column, so a single scan can read files of any dialect, and they reject malformed records.
The regexes use possessive quantifiers, so matching takes linear time and cannot overflow the stack on large fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Detectable delimiters, in tie-breaking order.
DELIMITERS = {"comma": ",", "semicolon": ";", "bar": "|", "tab": "\t"}
# Prefix of the placeholder record for unreadable content. The unbalanced quote makes parsing fail.
UNPARSEABLE_MARKER = '\0unreadable" '

# A field is either fully quoted, with inner quotes doubled, or contains no quotes or line breaks.
# "@" is a placeholder for the delimiter.
FIELD_PATTERN = r'"(?:[^"]+|"")*+"|[^"\r\n@]*+'
_RECORD_PATTERN = rf"\A(?:{FIELD_PATTERN})(?:@(?:{FIELD_PATTERN}))*+\z"
_DELIMITED_FIELD_PATTERN = rf"({FIELD_PATTERN})@"


def count_occurrences(text: Column | str, character: Column) -> Column:
    """Count the occurrences of a single-byte character in the text."""
    return F.octet_length(text) - F.octet_length(F.replace(text, character))


def strip_bom(line: Column | str) -> Column:
    """Remove one leading byte order mark (U+FEFF)."""
    return F.regexp_replace(line, "\\A\ufeff", "")


def outside_quotes(line: Column) -> Column:
    """Remove all double-quoted substrings from the line, including the quotes."""
    return F.when(line.contains('"'), F.regexp_replace(line, '"[^"]*+"', "")).otherwise(
        line
    )


def delimiter_counts(text: Column | str) -> Column:
    """Return an array with the occurrence count of each delimiter in ``DELIMITERS``."""
    return F.array(
        *(
            count_occurrences(text, F.lit(delimiter))
            for delimiter in DELIMITERS.values()
        )
    )


def detect_delimiter(header: Column) -> Column:
    """Return the most frequent delimiter in the header, ignoring quoted text."""
    counts = delimiter_counts(outside_quotes(header))
    position = F.array_position(counts, F.array_max(counts)).cast("int")
    return F.substring(F.lit("".join(DELIMITERS.values())), position, 1)


def tokens(line: Column, delimiter: Column) -> Column:
    """Split a record into fields with their quotes intact, or return null if it is malformed.

    Call :func:`unquote` separately: a higher-order function over the array would fall back from codegen.
    """
    escaped_delimiter = F.concat(F.lit("\\"), delimiter)

    def build_pattern(template: str) -> Column:
        return F.replace(F.lit(template), F.lit("@"), escaped_delimiter)

    is_plain = ~(line.contains('"') | line.contains("\n") | line.contains("\r"))
    return F.when(is_plain, F.split(line, escaped_delimiter)).when(
        F.regexp_instr(line, build_pattern(_RECORD_PATTERN)) == 1,
        F.regexp_extract_all(
            F.concat(line, delimiter), build_pattern(_DELIMITED_FIELD_PATTERN)
        ),
    )


def build_record_pattern(field_patterns: Column, delimiter: Column) -> Column:
    """Build a record regex from an array of field patterns. Atomic groups prevent backtracking across fields."""
    template = F.concat(
        F.lit(r"\A(?>(?:"), F.array_join(field_patterns, ")@)(?>(?:"), F.lit(r")\z)")
    )
    return F.replace(template, F.lit("@"), F.concat(F.lit("\\"), delimiter))


def unquote(token: Column) -> Column:
    """Unquote a token without trimming whitespace. Empty values become null."""
    unescaped = F.replace(
        F.substring(token, 2, F.length(token) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(token.isin("", '""'), None)
        .when(token.startswith('"'), unescaped)
        .otherwise(token)
    )


def values(record_tokens: Column | str) -> Column:
    """Unquote every token of a record and return the values as an array."""
    return F.transform(record_tokens, unquote)
