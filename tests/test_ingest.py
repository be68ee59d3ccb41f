"""Tests for ingestion and folder reloads across batches, interruptions and failures."""

import gzip
import random

import pytest

from quayside.batch.backfill import backfill
from quayside.batch.load_by_key import load_by_key
from quayside.operators import loads, notifications
from quayside.operators.routing import Layout, route_uploads
from quayside.sinks.catalog_lake import open_lake
from quayside.sinks.lake import Lake
from quayside.sources.file_store import FileStore
from quayside.sources.store import TableStore
from quayside.streaming import reload as reloading
from quayside.streaming.ingest import Ingest, IngestOptions, VersionedIngest
from quayside.streaming.reload import FolderReload
from tests.support.builders import (
    fail_once,
    make_df,
    local_path,
    make_queue,
    list_parquet_files,
    put_file,
    simulate_restart,
    collect_sorted_rows,
    make_store,
    make_upload_notifications,
)

FILES = {
    "SALES/jan/Orders.csv": ["id,zip", "1,007", "2,"],
    "SALES/feb/orders.csv": ["id;paid on", "3;2025-02-01"],
    "SALES/mar/orders.csv": ["id,zip", "ragged"],
    "hr/jan/staff.csv": ["name"],
}
JAN, FEB, MAR, STAFF = FILES
PRODUCTION_OPTIONS = IngestOptions(
    Layout(shared_bucket=True), keep_staging=False, delete_source=True
)


@pytest.fixture
def store(spark):
    return make_store(spark, FILES)


@pytest.fixture
def queue(lake):
    return make_queue(lake)


def deliver(consumer, queue, keys):
    queue.send(make_upload_notifications(consumer.lake.spark, keys))
    consumer.run(queue.stream())


def collect_statuses(ingest):
    return [row.status for row in ingest.ledger.read().orderBy("message_id").collect()]


@pytest.mark.parametrize(
    ("layout", "table", "location"),
    [
        (Layout(), "sales.orders_20", "sales/20/Orders"),
        (Layout(version=""), "sales.orders", "sales/Orders"),
        (
            Layout(version_from_folder=True, shared_bucket=True),
            "sales.orders_jan",
            "working/sales/jan/Orders",
        ),
        (Layout(append_load_id=True), "sales.orders_20_{}", "sales/20/Orders_{}"),
    ],
)
def test_layout_determines_target_table_and_location(spark, layout, table, location):
    route = route_uploads(
        notifications.decode(make_upload_notifications(spark, {1: JAN})), layout
    ).first()
    assert (route.target_table, route.location) == (
        table.format(route.load_id),
        location.format(route.load_id),
    )


def test_later_batches_and_duplicate_messages_leave_published_tables_unchanged(
    lake, store, queue
):
    deliver(
        Ingest(lake, store),
        queue,
        {1: MAR, 2: JAN, 3: "SALES/gone/orders.csv", 4: "root.csv"},
    )
    restarted = Ingest(Lake(lake.spark, lake.root, f"{lake.prefix}later_"), store)
    deliver(restarted, queue, {2: JAN, 5: FEB, 6: STAFF})

    assert collect_statuses(restarted) == [
        "bad_csv",
        "loaded",
        "missing",
        "bad_path",
        "exists",
        "loaded",
    ]
    assert collect_sorted_rows(restarted.lake.table("sales.orders_20")) == [
        (1, "007"),
        (2, None),
    ]
    assert restarted.lake.table("hr.staff_20").dtypes == [("name", "string")]
    assert collect_sorted_rows(
        restarted.quarantine().where("body IS NOT NULL"), "message_id", "reason"
    ) == [(4, "bad_path")]
    (staging_table,) = lake.spark.catalog.listTables(f"{lake.prefix}par")
    assert lake.table(f"par.{staging_table.name}").count() == 2
    assert restarted.store.listing().count() == len(FILES)


def test_ingest_is_exactly_once_when_interrupted_between_publish_and_ledger_append(
    lake, store, queue, monkeypatch
):
    ingest = Ingest(lake, store)
    fail_once(monkeypatch, ingest.ledger, "append")
    with pytest.raises(InterruptedError):
        deliver(ingest, queue, {1: JAN, 2: FEB})
    published_files = list_parquet_files(lake, "sales")
    announcer = ingest.announcer()
    announcer.run()
    assert announcer.read().isEmpty()

    ingest.run(queue.stream())
    for _ in range(2):
        announcer.run()
    assert collect_statuses(ingest) == ["loaded", "exists"]
    assert list_parquet_files(lake, "sales") == published_files
    assert collect_sorted_rows(announcer.read(), "target_table", "n_rows") == [
        ("sales.orders_20", 2)
    ]


def test_preserves_table_and_source_when_another_writer_published_first(
    spark, lake, store, queue
):
    lake.publish(spark.range(1), "sales.orders_20")
    ingest = Ingest(lake, store, PRODUCTION_OPTIONS)
    deliver(ingest, queue, {1: JAN})
    assert collect_statuses(ingest) == ["exists"]
    assert collect_sorted_rows(lake.table("sales.orders_20")) == [(0,)]
    assert ingest.store.deleted().isEmpty()


def test_cleanup_runs_after_failure_and_resumes_after_interruption(
    spark, lake, store, queue, monkeypatch
):
    ingest = Ingest(lake, store, PRODUCTION_OPTIONS)
    fail_once(monkeypatch, lake, "publish")
    fail_once(monkeypatch, lake, "drop_namespace_if_empty")
    with pytest.raises(InterruptedError, match="publish"):
        deliver(ingest, queue, {1: JAN, 2: JAN, 3: FEB})
    assert list_parquet_files(lake, "loading") == []
    assert ingest.store.deleted().isEmpty()

    fail_once(monkeypatch, ingest.store, "delete")
    with pytest.raises(InterruptedError, match="delete"):
        ingest.run(queue.stream())
    deliver(ingest, queue, {4: JAN})
    assert collect_statuses(ingest) == ["loaded", "missing", "exists", "missing"]
    assert collect_sorted_rows(ingest.store.deleted(), "object_key") == [(JAN,)]
    assert list_parquet_files(lake, "working/sales/20/Orders")
    assert list_parquet_files(lake, "loading") == []
    assert not spark.catalog.databaseExists(f"{lake.prefix}par")


def test_overwrite_ignores_out_of_order_older_load(lake, store, queue):
    ingest = Ingest(lake, store, IngestOptions(overwrite=True, keep_staging=False))
    for keys in [{1: JAN}, {5: FEB, 6: MAR}, {3: JAN}]:
        deliver(ingest, queue, keys)
    assert collect_statuses(ingest) == ["loaded", "superseded", "loaded", "bad_csv"]
    assert lake.table("sales.orders_20").dtypes == [
        ("id", "bigint"),
        ("paid_on", "date"),
    ]
    assert len(list_parquet_files(lake, "sales")) == 1


def test_strict_mode_raises_on_rejected_message(lake, store, queue):
    with pytest.raises(
        notifications.RejectedMessageError, match="2 was rejected as not_csv"
    ):
        deliver(
            Ingest(lake, store, IngestOptions(strict=True)),
            queue,
            {1: JAN, 2: "a/b.json"},
        )
    assert lake.receipts().isEmpty()


def test_reads_each_version_independently_with_its_own_schema(lake, store, queue):
    ingest = VersionedIngest(lake, store)
    deliver(ingest, queue, {1: JAN})
    deliver(ingest, queue, {2: FEB, 3: JAN})
    assert collect_statuses(ingest) == ["loaded", "loaded", "exists"]
    assert collect_sorted_rows(ingest.read_version("sales", "orders", "jan")) == [
        (1, "007"),
        (2, None),
    ]
    assert ingest.read_version("sales", "orders").dtypes == [
        ("id", "bigint"),
        ("paid_on", "date"),
    ]
    with pytest.raises(KeyError):
        ingest.read_version("sales", "orders", "mar")


def test_load_conflict_resolution_matches_sequential_processing(spark):
    rng = random.Random(7)
    attempts = [
        (n, f"t{rng.randrange(40)}", rng.randrange(25), rng.random() < 0.7, n % 9 > 0)
        for n in range(150)
    ]
    filled_slots = {"t0"}
    deleted_ids = set()
    expected = []
    for load_no, slot, object_id, deletes_source, is_valid in attempts:
        if is_valid and slot not in filled_slots and object_id not in deleted_ids:
            expected.append(load_no)
            filled_slots.add(slot)
            deleted_ids.update([object_id] * deletes_source)

    schema = (
        "load_no INT, slot STRING, object_id INT, deletes BOOLEAN, is_sound BOOLEAN"
    )
    winners = loads.resolve_first_wins_with_deletes(
        make_df(spark, attempts, schema), make_df(spark, [("t0",)], "slot STRING")
    )
    assert sorted(row.load_no for row in winners.rows.collect()) == expected


def test_failed_reload_preserves_existing_table(spark, lake, queue, monkeypatch):
    files = {
        "My-Data/good/a.csv": ["n,price (GBP)", "1,2.5"],
        "My-Data/good/b.txt": ["other;names", "2;3"],
        "My-Data/good/deeper/c.csv": ["not", "included"],
        "My-Data/misfit/a.csv": ["n", *["1"] * 100, "late text"],
        "My-Data/ragged/a.csv": ["n", "1"],
        "My-Data/ragged/b.csv": ["n,m", "1,2"],
    }
    reload = FolderReload(lake, make_store(spark, files))
    fail_once(monkeypatch, reload.failures, "append")
    with pytest.raises(InterruptedError):
        deliver(reload, queue, {1: "My-Data/good/a.csv"})
    deliver(
        reload,
        queue,
        {
            2: "My-Data/misfit/a.csv",
            3: "My-Data/ragged/a.csv",
            4: "My-Data/good/gone.csv",
        },
    )

    reloaded_df = lake.table("reloaded.my_data")
    assert reloaded_df.dtypes == [("n", "bigint"), ("price__GBP", "double")]
    assert collect_sorted_rows(reloaded_df) == [(1, 2.5), (2, 3.0)]
    assert lake.receipt("reloaded.my_data").generation == 1
    failures = collect_sorted_rows(reload.failures.read(), "message_id", "failure")
    assert failures == [(2, "bad_value"), (3, "bad_folder"), (4, "missing")]
    assert lake.pending_staging() == list_parquet_files(lake, "loading") == []


def test_reload_reads_all_data_files_or_records_failure_reason(
    spark, lake, queue, tmp_path
):
    # x.gz is intentionally corrupt.
    valid_files = {
        "a.csv": "n\n1\n",
        "_b.csv": "n\n2\n",
        "c.10:30.csv": "n\n3\n",
        "d.gz": gzip.compress(b"n\n4\n"),
    }
    files = {f"whole/in/{name}": content for name, content in valid_files.items()}
    for key, content in (
        files
        | {"cut/in/a.csv": "n\n1\n", "cut/in/x.gz": "not gzip", "blank/in/a.csv": ""}
    ).items():
        put_file(tmp_path, f"ingest/{key}", content)
    reload = FolderReload(lake, FileStore(spark, str(tmp_path)))
    deliver(
        reload, queue, {1: "cut/in/a.csv", 2: "whole/in/a.csv", 3: "blank/in/a.csv"}
    )
    assert collect_sorted_rows(lake.table("reloaded.whole")) == [(1,), (2,), (3,), (4,)]
    assert collect_sorted_rows(reload.failures.read(), "message_id", "failure") == [
        (1, "bad_folder"),
        (3, "bad_csv"),
    ]


def test_reload_finds_latest_valid_folder_and_skips_older_ones(
    spark, lake, queue, monkeypatch
):
    monkeypatch.setattr(reloading, "_WAVE", 2)
    contents = {
        "a": ["n", "1"],
        "b": ["n", "2"],
        **dict.fromkeys("cdefg", ["n", "1,2"]),
    }
    reload = FolderReload(
        lake,
        make_store(
            spark, {f"set/{name}/x.csv": lines for name, lines in contents.items()}
        ),
    )
    keys = {n: f"set/{name}/x.csv" for n, name in enumerate("gfedabc", 1)}
    deliver(reload, queue, keys | {8: "set/a/gone.csv"})
    assert collect_sorted_rows(lake.table("reloaded.set")) == [(2,)]
    assert collect_sorted_rows(reload.failures.read(), "message_id") == [
        (3,),
        (4,),
        (7,),
        (8,),
    ]


def test_lookup_uses_only_latest_object_for_duplicate_key(spark, lake, queue):
    distinct_key_store = make_store(
        spark, {"a/in/t.csv": ["old", "1"], "a/in/T.csv": ["new", "2"]}
    )
    store = TableStore(
        distinct_key_store.listing().replace("a/in/T.csv", "a/in/t.csv"),
        distinct_key_store.all_records(),
    )
    queue.send(make_upload_notifications(spark, {1: "a/in/t.csv"}))
    FolderReload(lake, store).run(queue.stream())
    assert lake.table("reloaded.a").columns == ["new"]
    assert lake.table(
        load_by_key(lake, store, "a/in/t.csv", ingest_delete=True).target_table
    ).columns == ["new"]
    assert load_by_key(lake, store, "a/in/t.csv").status == "missing"


def test_rejected_table_and_corrupt_file_do_not_block_other_loads(
    spark, lake, queue, tmp_path
):
    # The second file is intentionally invalid UTF-8.
    dataset = f"{lake.prefix}fleet"
    unprefixed_lake = Lake(spark, str(tmp_path / "lake"))
    keys = dict(
        enumerate(
            [
                "global_temp/a/t.csv",
                *(f"{dataset}/a/{name}.csv" for name in ("bad", "one", "two")),
            ],
            1,
        )
    )
    for message_id, key in keys.items():
        put_file(
            tmp_path,
            f"store/ingest/{key}",
            b"n\n\xff\n" if message_id == 2 else "n\n1\n",
        )
    ingest = Ingest(
        unprefixed_lake, FileStore(spark, str(tmp_path / "store")), PRODUCTION_OPTIONS
    )
    deliver(ingest, queue, {1: keys[1], 2: keys[2], 3: keys[3], 4: keys[1]})
    deliver(ingest, queue, {5: keys[4], 6: keys[2], 7: keys[1]})

    assert collect_statuses(ingest) == [
        "failed",
        "bad_csv",
        "loaded",
        "failed",
        "loaded",
        "bad_csv",
        "failed",
    ]
    assert all(
        "global_temp" in row.failure
        for row in ingest.quarantine().where("reason = 'failed'").collect()
    )
    assert collect_sorted_rows(ingest.store.listing(), "object_key") == [
        (keys[1],),
        (keys[2],),
    ]
    assert collect_sorted_rows(simulate_restart(unprefixed_lake).recover(), "name") == [
        (f"{dataset}.one_20",),
        (f"{dataset}.two_20",),
    ]


@pytest.mark.parametrize("job", [Ingest, VersionedIngest])
def test_ledger_records_correct_location_for_long_table_name(spark, lake, queue, job):
    keys = {n: f"{'d' * 300}/jan/{'s' * 300}{n}.csv" for n in (1, 2)}
    ingest = job(
        lake, make_store(spark, {key: ["n", str(n)] for n, key in keys.items()})
    )
    deliver(ingest, queue, keys)
    assert collect_statuses(ingest) == ["loaded"] * 2
    for row in ingest.ledger.read().collect():
        assert row.folder.replace("~/", "").startswith(f"{row.location}/")
        for folder in [row.folder, row.staging_folder][
            : 1 + ingest.options.keep_staging
        ]:
            assert collect_sorted_rows(spark.read.parquet(f"{lake.root}/{folder}")) == [
                (row.message_id,)
            ]


@pytest.mark.parametrize("batch_size", [1, 3, None])
@pytest.mark.parametrize(
    ("job", "second"), [(Ingest, "exists"), (VersionedIngest, "loaded")]
)
def test_results_are_independent_of_batch_size(
    lake, store, queue, job, second, batch_size
):
    for keys in [{4: JAN}, {2: FEB}, {1: JAN, 3: MAR}, {2: FEB}]:
        queue.send(make_upload_notifications(lake.spark, keys))
    ingest = job(lake, store)
    ingest.run(queue.stream(), batch_size=batch_size)
    assert collect_statuses(ingest) == ["loaded", second, "bad_csv", "exists"]
    assert ingest.ledger.last_batch_id() == {1: 3, 3: 1, None: 0}[batch_size]
    folder = ingest.loaded().where("message_id = 1").first().folder
    assert collect_sorted_rows(lake.spark.read.parquet(lake.path(folder))) == [
        (1, "007"),
        (2, None),
    ]


def test_ingest_publishes_directly_to_configured_catalog_and_format(
    spark, lake, store, queue, monkeypatch
):
    orc_lake = open_lake(spark, lake.root, "spark_catalog", "orc", lake.prefix)
    ingest = Ingest(orc_lake, store, PRODUCTION_OPTIONS)
    fail_once(monkeypatch, orc_lake, "_store_receipt")
    with pytest.raises(InterruptedError):
        deliver(ingest, queue, {1: JAN})
    ingest.run(queue.stream())
    assert (collect_statuses(ingest), orc_lake.format_of("sales.orders_20")) == (
        ["loaded"],
        "orc",
    )
    assert collect_sorted_rows(orc_lake.table("sales.orders_20")) == [
        (1, "007"),
        (2, None),
    ]
    assert collect_sorted_rows(orc_lake.receipts(), "name") == [("sales.orders_20",)]
    assert (
        list_parquet_files(lake, "working") == list_parquet_files(lake, "loading") == []
    )


def test_restart_reports_and_unmounts_orphaned_staging(
    spark, lake, store, queue, monkeypatch
):
    # Simulate a killed process, which neither publishes nor runs cleanup.
    for target, method_name in [
        (lake.storage, "discard"),
        (lake, "unmount"),
        (lake, "drop_namespace_if_empty"),
    ]:
        monkeypatch.setattr(target, method_name, lambda _: None)
    fail_once(monkeypatch, lake, "publish")
    with pytest.raises(InterruptedError):
        deliver(Ingest(lake, store, PRODUCTION_OPTIONS), queue, {1: JAN})

    restarted_lake = simulate_restart(lake)
    (orphaned_folder,) = restarted_lake.pending_staging()
    assert local_path(lake, orphaned_folder).exists()
    assert spark.catalog.databaseExists(f"{lake.prefix}par")
    Ingest(restarted_lake, store, PRODUCTION_OPTIONS).run(queue.stream())
    assert restarted_lake.table("sales.orders_20").count() == 2
    assert restarted_lake.pending_staging() == [orphaned_folder]
    assert not spark.catalog.databaseExists(f"{lake.prefix}par")


def test_deleted_source_is_hidden_from_all_jobs(lake, store, queue):
    assert load_by_key(lake, store, STAFF, ingest_delete=True).source_deleted
    ingest = Ingest(simulate_restart(lake), store)
    reload = FolderReload(simulate_restart(lake), store)
    deliver(ingest, queue, {1: STAFF})
    reload.run(queue.stream())
    assert (
        collect_statuses(ingest)
        == [row.failure for row in reload.failures.read().collect()]
        == ["missing"]
    )
    assert collect_sorted_rows(backfill(simulate_restart(lake), store), "name") == [
        ("sales.orders",)
    ]
    assert (
        simulate_restart(lake)
        .private_copy(store)
        .records(store.listing())
        .where("line = 'name'")
        .isEmpty()
    )


def test_backfill_merges_schemas_and_records_skipped_files(spark, lake, store):
    lake.publish(spark.range(1), "hr.staff")
    assert collect_sorted_rows(backfill(lake, store), "name", "status") == [
        ("hr.staff", "exists"),
        ("sales.orders", "loaded"),
    ]
    orders_df = lake.table("sales.orders")
    assert orders_df.dtypes == [
        ("id", "bigint"),
        ("paid_on", "date"),
        ("zip", "string"),
        ("_source_object_id", "bigint"),
    ]
    assert collect_sorted_rows(orders_df, "id", "zip", "_source_object_id") == [
        (1, "007", 1),
        (2, None, 1),
        (3, None, 2),
    ]
    malformed_files_df = spark.read.parquet(
        lake.state_path("backfill", "unsound-files")
    )
    assert collect_sorted_rows(malformed_files_df, "object_key", "reason") == [
        (MAR, "too_few")
    ]
