"""``TIMESTAMP_NTZ`` arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_micros(timestamp_ntz: Column) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to epoch microseconds. ``timestampdiff`` would use the session time zone."""
    seconds = (timestamp_ntz - F.expr(_EPOCH)).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), F.expr(_EPOCH))


def hour_start(timestamp_ntz: Column) -> Column:
    """Truncate a ``TIMESTAMP_NTZ`` to the hour."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp_ntz), timestamp_ntz.cast("date").cast("timestamp_ntz")
    )
