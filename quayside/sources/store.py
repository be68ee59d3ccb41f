"""Object store abstractions that expose an object listing and the records of CSV objects."""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import paths
from quayside.operators import blocks, dialects
from quayside.operators.joins import lookup_join
from quayside.operators.merges import get_latest_per_key
from quayside.operators.pinning import MaterializedFrame, checkpoint, pin
from quayside.sources.queue import FolderQueue
from quayside.sources.tables import SCHEMAS, read_table
from quayside.storage import Storage

LANDING_BUCKET = "ingest"
ADDRESS_COLUMNS = ["bucket_name", "object_key"]
ARRIVAL_ORDER = ["last_modified", "object_id"]

# Up to this many object IDs are selected with an IN filter, which is pushed down to the scan to skip row groups.
_MAX_PUSHDOWN_IDS = 100


def landed(listing: DataFrame) -> DataFrame:
    """Filter a listing to the objects in the landing bucket."""
    return listing.where(F.col("bucket_name") == LANDING_BUCKET)


def landed_csv(listing: DataFrame) -> DataFrame:
    """Filter a listing to the CSV objects in the landing bucket."""
    return landed(listing).where(paths.is_csv("object_key"))


def filter_records_by_objects(
    records: DataFrame, objects: DataFrame | MaterializedFrame
) -> DataFrame:
    """Return the records that belong to the given objects."""
    ids = pin(objects.select("object_id"))
    if ids.max_rows > _MAX_PUSHDOWN_IDS:
        return blocks.join_files(records, ids, "semi")
    id_list = ", ".join(f"{row.object_id}L" for row in ids.rows.collect()) or "NULL"
    return records.where(f"object_id IN ({id_list})")


def get_latest_objects(listing: DataFrame) -> DataFrame:
    """Deduplicate a listing, keeping the latest object for each bucket and key."""
    return get_latest_per_key(listing, ADDRESS_COLUMNS, F.struct(*ARRIVAL_ORDER))


class ObjectStore(ABC):
    """Interface that jobs use to list and read objects."""

    # Whether filtering an existing records DataFrame is as cheap as requesting fewer objects.
    # False for stores that re-read the files on every pass.
    can_filter_records = True

    @abstractmethod
    def listing(self) -> DataFrame:
        """Return one row per object.

        The columns are ``object_id``, ``ADDRESS_COLUMNS``, ``etag``, ``size_bytes`` and ``last_modified``.
        """

    @abstractmethod
    def records(self, objects: DataFrame | MaterializedFrame) -> DataFrame:
        """Return ``object_id``, ``record_no`` and ``line`` for each record of the given objects.

        Objects are identified by ``object_id`` and ``ADDRESS_COLUMNS``. When there are many objects, the records
        are bucketed so that later passes avoid a shuffle; see ``blocks``.
        """

    def listing_near(self, addresses: DataFrame) -> DataFrame:
        """Return a subset of the listing that covers at least the folders of the ``ADDRESS_COLUMNS`` rows."""
        return self.listing()

    def find(self, addresses: MaterializedFrame) -> MaterializedFrame:
        """Look up the latest ``object_id`` for each address, dropping addresses that have no object."""
        objects = lookup_join(
            self.listing_near(addresses.rows),
            addresses.select(*ADDRESS_COLUMNS),
            ADDRESS_COLUMNS,
            "semi",
        )
        latest_object_id = F.expr(
            "max_by(object_id, struct(last_modified, object_id)) AS object_id"
        )
        return pin(objects.groupBy(*ADDRESS_COLUMNS).agg(latest_object_id))


class TableStore(ObjectStore):
    """A store whose listing and records have been exported as tables."""

    def __init__(self, listing: DataFrame, records: DataFrame) -> None:
        self._listing = listing
        self._records = records

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> TableStore:
        """Create a store from the ``store_objects`` and ``csv_records`` input tables."""
        return cls(
            read_table(spark, data_dir, "store_objects"),
            read_table(spark, data_dir, "csv_records"),
        )

    def listing(self) -> DataFrame:
        return self._listing

    def records(self, objects: DataFrame | MaterializedFrame) -> DataFrame:
        ids = pin(objects.select("object_id"))
        if not ids.can_broadcast:
            return filter_records_by_objects(self._buckets, ids)
        records = filter_records_by_objects(self._records, ids)
        return (
            blocks.bucket_by_block(records)
            if blocks.exceeds_broadcast_limit(ids)
            else self._spread(records)
        )

    def all_records(self) -> DataFrame:
        """Return the records of all objects, including objects missing from the listing."""
        return (
            self._buckets
            if blocks.exceeds_broadcast_limit(pin(self._listing.select("object_id")))
            else self._spread(self._records)
        )

    def _spread(self, records: DataFrame) -> DataFrame:
        """Repartition by block up front if the table has so few input splits that most cores would be idle."""
        num_cores = records.sparkSession.sparkContext.defaultParallelism
        return (
            records
            if 2 * self._n_splits > num_cores
            else checkpoint(blocks.repartition_by_block(records, num_cores))
        )

    @cached_property
    def _buckets(self) -> DataFrame:
        return blocks.bucket_by_block(self._records)

    @cached_property
    def _n_splits(self) -> int:
        return self._records.rdd.getNumPartitions()


class DialectDetectingStore(ObjectStore):
    """A store wrapper that detects each file's title lines, quoting and formats and normalizes it to standard CSV.

    Skipped title lines are written to the ``quarantine`` folder.
    """

    def __init__(self, spark: SparkSession, base: ObjectStore, quarantine: str) -> None:
        self._base = base
        self._titles = FolderQueue(spark, quarantine, SCHEMAS["csv_records"])

    def listing(self) -> DataFrame:
        return self._base.listing()

    def listing_near(self, addresses: DataFrame) -> DataFrame:
        return self._base.listing_near(addresses)

    def find(self, addresses: MaterializedFrame) -> MaterializedFrame:
        return self._base.find(addresses)

    def records(self, objects: DataFrame | MaterializedFrame) -> DataFrame:
        records = self._base.records(objects)
        detected_dialects = dialects.guess_dialects(records)
        self._titles.send(dialects.find_title_lines(records, detected_dialects))
        return checkpoint(dialects.standardise(records, detected_dialects))

    def skipped_titles(self) -> DataFrame:
        """Return the distinct records that were quarantined as title lines."""
        return self._titles.read().distinct()


class CopyOnWriteStore(ObjectStore):
    """A copy-on-write view of a store that lets jobs soft-delete objects. Opened by ``Lake.private_copy``.

    As in a versioned bucket, deleting an object adds a delete marker. The object can then no longer be listed or
    read, and its address resolves to nothing until a new upload. The underlying data belongs to the store's owner,
    who can purge the objects returned by :meth:`deleted`.
    """

    def __init__(
        self, spark: SparkSession, base: ObjectStore, marker_folder: str
    ) -> None:
        self._spark = spark
        is_same_copy = (
            isinstance(base, CopyOnWriteStore) and base._marker_folder == marker_folder
        )
        self._base = base._base if is_same_copy else base
        self.can_filter_records = base.can_filter_records
        self._marker_folder = marker_folder
        self._storage = Storage(spark)

    def listing(self) -> DataFrame:
        return self._remaining(self._base.listing())

    def listing_near(self, addresses: DataFrame) -> DataFrame:
        return self._remaining(self._base.listing_near(addresses))

    def find(self, addresses: MaterializedFrame) -> MaterializedFrame:
        return self._remaining(self._base.find(addresses))

    def records(self, objects: DataFrame | MaterializedFrame) -> DataFrame:
        return self._base.records(self._remaining(objects))

    def delete(self, objects: DataFrame) -> None:
        """Soft-delete the objects with these ``object_id`` values. The operation is atomic and idempotent."""
        self._markers.send(objects.select("object_id"))

    def deleted(self) -> DataFrame:
        """Return the listing rows of the deleted objects."""
        return self._base.listing().join(self._markers.read(), "object_id", "semi")

    @cached_property
    def _markers(self) -> FolderQueue:
        return FolderQueue(self._spark, self._marker_folder, "object_id BIGINT")

    def _remaining[Objects: (DataFrame, MaterializedFrame)](
        self, objects: Objects
    ) -> Objects:
        def exclude_deleted(df: DataFrame) -> DataFrame:
            return df.join(self._markers.read(), "object_id", "anti")

        if not self._storage.exists(self._marker_folder):
            return objects
        return (
            objects.narrowed(exclude_deleted)
            if isinstance(objects, MaterializedFrame)
            else exclude_deleted(objects)
        )
