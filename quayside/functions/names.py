"""Build and validate safe identifiers for columns, datasets and loads."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def _trim_underscores(name: Column) -> Column:
    return F.btrim(name, F.lit("_"))


def sanitise(text: Column | str) -> Column:
    """Replace each run of characters other than ASCII letters and digits with ``_``, then trim outer underscores."""
    return _trim_underscores(F.regexp_replace(text, "[^A-Za-z0-9]+", "_"))


def sanitise_per_character(text: Column | str) -> Column:
    """Like :func:`sanitise`, but replace each unsafe character with its own ``_``."""
    return _trim_underscores(F.regexp_replace(text, "[^A-Za-z0-9]", "_"))


def is_identifier_prefix(name: Column) -> Column:
    """Check that the name starts with an ASCII letter and contains only ASCII letters, digits and ``_``."""
    return name.rlike(r"\A[A-Za-z][A-Za-z0-9_]*+\z")


def is_identifier(name: Column) -> Column:
    """Check that the name is a valid namespace or table name: an identifier prefix that does not end in ``_``."""
    return is_identifier_prefix(name) & ~name.endswith("_")


def lowercase_names(names: Column) -> Column:
    """Lowercase every name in an array."""
    return F.transform(names, lambda name: F.lower(name))


@cache
def column_names(
    header: str, sanitiser: Callable[[Column], Column] = sanitise
) -> Column:
    """Convert an array of header fields to SQL column names that are case-insensitively unique.

    A field that is empty after applying ``sanitiser`` is named ``col_<position>``. Duplicate names are resolved
    from left to right by appending the smallest unused suffix: ``_2``, ``_3`` and so on.
    """

    def get_base_name(field: Column, index: Column) -> Column:
        return F.coalesce(
            F.nullif(sanitiser(field), F.lit("")), F.concat(F.lit("col_"), index + 1)
        )

    def append_unique_name(used: Column, name: Column) -> Column:
        used_lower = lowercase_names(used)
        candidates = F.transform(
            F.sequence(F.lit(2), F.size(used) + 2),
            lambda n: F.concat_ws("_", F.lower(name), n),
        )
        suffix = F.substring_index(F.array_except(candidates, used_lower)[0], "_", -1)
        unique = F.when(
            F.array_contains(used_lower, F.lower(name)), F.concat_ws("_", name, suffix)
        ).otherwise(name)
        return F.array_append(used, unique)

    base_names = F.transform(header, get_base_name)
    all_unique = F.size(F.array_distinct(lowercase_names(base_names))) == F.size(header)
    return F.when(all_unique, base_names).otherwise(
        F.aggregate(base_names, F.array().cast("array<string>"), append_unique_name)
    )


def load_id(etag: Column | str, path: Column | str) -> Column:
    """Return the sanitised eTag followed by a four-digit hash of the path, so replays get the same id."""
    path_hash = (
        F.conv(F.substring(F.sha1(path), 1, 8), 16, 10).cast("bigint") % 9000 + 1000
    )
    return F.concat(sanitise(etag), path_hash)


def run_fingerprint(
    dag_id: Column | str, run_id: Column | str, task_id: Column | str
) -> Column:
    """Return the SHA-1 hex digest that identifies a task within a DAG run."""
    return F.sha1(
        F.format_string("dag_id=%s/run_id=%s/task_id=%s", dag_id, run_id, task_id)
    )
