"""Helpers for parsing and building slash-separated object keys."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

CSV_SUFFIX = ".csv"
# One or more non-empty folder names made of ASCII letters, digits, hyphens and underscores.
FOLDERS_PATTERN = r"[A-Za-z0-9_-]++(?:/[A-Za-z0-9_-]++)*+"

# File systems limit name length, so long folder names are split into subfolders, with "~" as a continuation marker.
_MAX_NAME_CHUNK_PATTERN = r"[^/~]{200}(?=[^/~])"


def to_storage_path(location: str) -> str:
    """Map a valid location to its storage path, splitting long folder names losslessly. Short names are unchanged."""
    return re.sub(_MAX_NAME_CHUNK_PATTERN, r"\g<0>~/", location)


def to_storage_path_column(location: Column | str) -> Column:
    """Column expression equivalent of :func:`to_storage_path`."""
    return F.regexp_replace(location, _MAX_NAME_CHUNK_PATTERN, "$0~/")


def first_segment(path: Column | str) -> Column:
    """Return the part before the first slash, or the whole path if there is no slash."""
    return F.substring_index(path, "/", 1)


def last_segment(path: Column | str) -> Column:
    """Return the part after the last slash, or the whole path if there is no slash."""
    return F.substring_index(path, "/", -1)


def parent(path: Column | str) -> Column:
    """Return the part before the last slash, or an empty string if there is no slash."""
    return F.left(path, F.length(path) - F.length(last_segment(path)) - 1)


def stem(path: Column | str) -> Column:
    """Return the file name up to its first dot, so that ``calls.0.csv`` and ``calls.1.csv`` share a stem."""
    return F.substring_index(last_segment(path), ".", 1)


def folder(path: Column | str, depth: int) -> Column:
    """Return the folder name at the 1-based ``depth``, or null if it is missing or empty."""
    return F.nullif(F.split_part(parent(path), F.lit("/"), F.lit(depth)), F.lit(""))


def join(*segments: Column | str) -> Column:
    """Join path segments with slashes."""
    return F.concat_ws("/", *segments)


def is_csv(path: Column | str) -> Column:
    """Check whether the path ends in ``.csv`` (case-sensitive)."""
    return F.endswith(path, F.lit(CSV_SUFFIX))


def has_valid_folders(path: Column | str) -> Column:
    """Check that the path has at least one parent folder and that all folder names are valid."""
    return parent(path).rlike(rf"\A{FOLDERS_PATTERN}\z")


def decode_slashes(key: Column | str) -> Column:
    """Decode only uppercase ``%2F`` in a notification's object key, which is all that routing needs."""
    return F.replace(key, F.lit("%2F"), F.lit("/"))


def decode_key(key: Column) -> Column:
    """Fully URL-decode a notification's object key, or return null if a ``%`` is not followed by two hex digits."""
    return F.when(~key.rlike("%(?![0-9A-Fa-f]{2})"), F.try_url_decode(key))
