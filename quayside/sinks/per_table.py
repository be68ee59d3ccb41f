"""Work that takes a statement of its own for every table, since each has its own schema and catalog entry."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import batched

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row

_MAX_CONCURRENT_TABLES = 16
_TABLES_PER_PAGE = 64


def paginate_tables(tables: DataFrame) -> Iterator[tuple[Row, ...]]:
    """Fetch rows that describe tables, and hold names and paths only, a bounded number at a time."""
    return batched(tables.toLocalIterator(prefetchPartitions=True), _TABLES_PER_PAGE)


def for_each_table(tables: DataFrame, action: Callable[[Row], object]) -> None:
    """Call ``action`` for each row that describes a table, several at a time, and pass on the first error."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_TABLES) as pool:
        for page in paginate_tables(tables):
            # Each call gets its own copy of the caller's job properties, so stopping a stream cancels it too.
            calls = [
                pool.submit(inheritable_thread_target(tables.sparkSession)(action), row)
                for row in page
            ]
            for call in calls:
                call.result()
