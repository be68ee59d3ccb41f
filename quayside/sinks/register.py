"""The eTag registry: a table of all previously seen eTags, used for deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.bloom import BloomTable
from quayside.operators.joins import anti_join_history
from quayside.operators.pinning import pin
from quayside.sinks.lake import Lake

MAX_ETAG_LENGTH = 50
PREFILTER_TABLE = "registry.prefilter"


def has_valid_etag_length() -> Column:
    """Return a predicate that checks whether ``etag`` is short enough to be registered."""
    return F.length("etag") <= MAX_ETAG_LENGTH


class Register:
    """An append-only table with a single ``etag`` column. Concurrent writers are not supported."""

    def __init__(
        self,
        lake: Lake,
        start_from: DataFrame | None = None,
        name: str = "registry.register",
    ) -> None:
        """Open the registry. If it does not exist, create it empty or seeded from ``start_from``."""
        self._lake = lake
        self._name = name
        if lake.receipt(name) is None:
            initial_df = (
                lake.spark.sql("SELECT '' AS etag LIMIT 0")
                if start_from is None
                else start_from.select("etag")
            )
            lake.publish(initial_df, name)

    def read(self) -> DataFrame:
        """Return all rows of the registry."""
        return self._lake.table(self._name)

    def add(self, candidates: DataFrame) -> DataFrame:
        """Append the candidate eTags that are not yet registered, one row per ``etag``, and return those rows.

        The call is idempotent: a retry adds no duplicates and completes an interrupted append.
        """
        new_etags = pin(
            anti_join_history(
                candidates.where(has_valid_etag_length()), self.read(), "etag"
            )
        )
        if new_etags.max_rows:
            self._lake.append(new_etags.rows, self._name)
        return new_etags.rows


def save_prefilter(lake: Lake, prefilter: BloomTable) -> None:
    """Publish the registry's Bloom filter for consumers to load."""
    lake.replace(
        prefilter.words, PREFILTER_TABLE, properties={"n_words": str(prefilter.n_words)}
    )


def load_prefilter(lake: Lake) -> BloomTable:
    """Load the stored Bloom filter, which identifies eTags that are definitely new without reading the registry."""
    return BloomTable(
        lake.table(PREFILTER_TABLE),
        int(lake.receipt(PREFILTER_TABLE).properties["n_words"]),
    )
