"""Tests for the feed and reconciliation operators, using small synthetic files and hand-computed expected rows."""

from datetime import timedelta

import pytest

from quayside.batch.feed_merge import union_with_schema
from quayside.operators import duplicates, feeds, reconciliation
from quayside.operators.feeds import Deliveries
from quayside.sources.tables import SCHEMAS
from tests.support.builders import make_df, collect_sorted_rows, make_store
from tests.support.odd_tables import START, make_upload_body

FILES = {
    "Shop/jan/items.csv": ["id,cost", "1,10", "2,20", "2,20"],
    "shop/feb/Items.1.csv": ["ID,Cost", "2,20", "3,2.5"],
    "shop/feb/items.2.csv": ["note;id", "late;4"],
    "shop/mar/items.csv": ["id,cost", "5"],
    "depot/jan/copy.csv": ["id,cost", "1,10", "2,20", "2,20"],
    "shop/jan/readme.txt": ["no feed file"],
}


@pytest.fixture(scope="module")
def store(spark):
    return make_store(spark, FILES)


@pytest.fixture(scope="module")
def deliveries(store):
    return Deliveries.of(store, "shop.items")


@pytest.fixture(scope="module")
def columns(deliveries):
    return deliveries.columns()


def announcements(spark, *uploads):
    rows = [
        (n, START, make_upload_body("ingest", key, etag))
        for n, (key, etag) in enumerate(uploads)
    ]
    return make_df(spark, rows, SCHEMAS["notifications"])


def test_versions_are_numbered_in_arrival_order(store):
    assert collect_sorted_rows(
        feeds.build_version_inventory(feeds.feed_files(store.listing()))
    ) == [
        (1, "shop.items", "jan", 1, 1, False),
        (2, "shop.items", "feb", 2, 2, False),
        (3, "shop.items", "feb", 3, 2, False),
        (4, "shop.items", "mar", 4, 1, True),
        (5, "depot.copy", "jan", 1, 1, True),
    ]


def test_merged_schema_covers_all_valid_files(columns):
    assert collect_sorted_rows(feeds.merge_schemas(columns).drop("feed")) == [
        ("cost", "double", 2, True, ["bigint", "double"]),
        ("id", "bigint", 3, False, ["bigint"]),
        ("note", "string", 1, True, ["string"]),
    ]


def test_schema_drift_compares_consecutive_valid_files(columns):
    assert collect_sorted_rows(
        feeds.detect_schema_changes(columns),
        "object_id",
        "previous_id",
        "column_name",
        "change",
    ) == [
        (2, 1, "cost", "retyped"),
        (3, 2, "cost", "dropped"),
        (3, 2, "id", "moved"),
        (3, 2, "note", "added"),
    ]


def test_versions_are_compared_as_multisets_of_lines(deliveries):
    diff_df = feeds.diff_versions(deliveries).drop("feed")
    assert collect_sorted_rows(diff_df) == [
        ("feb", "jan", 3, 1, 2, 2),
        ("mar", "feb", 1, 0, 1, 3),
    ]


def test_union_matches_columns_by_name_and_counts_type_mismatches(deliveries):
    union_df = union_with_schema(
        deliveries, deliveries.sound(), {"id": "bigint", "cost": "bigint"}
    )
    expected = [
        (1, 10, 0),
        (2, 20, 0),
        (2, 20, 0),
        (2, 20, 0),
        (3, None, 1),
        (4, None, 0),
    ]
    assert collect_sorted_rows(union_df, "id", "cost", "n_misfits") == expected


def test_duplicate_maps_to_its_original_and_links_their_folders(store):
    listing_df = store.listing()
    assert collect_sorted_rows(
        duplicates.find_duplicate_objects(listing_df),
        "object_id",
        "original_id",
        "n_copies",
    ) == [(5, 1, 2)]
    assert collect_sorted_rows(
        duplicates.find_identical_files(listing_df, store.all_records())
    ) == [(1, 1, 2, 4, 1), (5, 1, 2, 4, 1)]
    assert collect_sorted_rows(duplicates.group_linked_folders(listing_df)) == [
        ("Shop/jan", "Shop/jan", 2, 2),
        ("depot/jan", "Shop/jan", 2, 2),
        ("shop/feb", "shop/feb", 1, 2),
        ("shop/jan", "shop/jan", 1, 1),
        ("shop/mar", "shop/mar", 1, 1),
    ]


def test_missed_objects_are_classified_by_queued_notifications(spark, store):
    registry_df = make_df(spark, [("etag0",), ("ETAG1",), (None,)], "etag STRING")
    messages_df = announcements(
        spark, ("other/x.csv", "etag1"), ("shop/feb/items.2.csv", "older")
    )
    missed_df = reconciliation.classify_missed_objects(
        store.listing(), registry_df, messages_df
    )
    assert collect_sorted_rows(missed_df, "object_id", "state") == [
        (2, "queued"),
        (3, "stale"),
        (4, "unannounced"),
    ]


def test_consecutive_objects_without_notifications_form_an_outage(spark, store):
    messages_df = announcements(
        spark, ("Shop/jan/items.csv", "etag0"), ("depot/jan/copy.csv", "etag0")
    )
    started_at, ended_at, resumed_at = (START + timedelta(minutes=n) for n in (2, 4, 5))
    assert collect_sorted_rows(
        reconciliation.detect_outages(store.listing(), messages_df)
    ) == [(2, started_at, ended_at, 3, 3, resumed_at)]
