"""Tests that stream consumers produce the same result regardless of input order, batching and restarts."""

import threading

import pytest
from pyspark.sql import functions as F

from quayside.plans import consumers_sql
from quayside.sinks.lake import Lake
from quayside.sinks.register import Register
from quayside.sources.tables import SCHEMAS, read_table
from quayside.streaming.consumer import (
    ArchiveConsumer,
    consume,
    deduplicate_stream,
    run_with_restarts,
)
from quayside.streaming.folder_append import FolderAppendConsumer
from quayside.streaming.intake import MessageIntake, read_raw_messages
from quayside.streaming.monitors import (
    DeliveryTracker,
    ObjectInventory,
    UploadVolumeMonitor,
)
from quayside.streaming.registration import Registration, sweep
from tests.support.builders import (
    fail_once,
    make_queue,
    put_file,
    collect_sorted_rows,
    make_store,
    make_upload_notifications,
)
from tests.support.compare import assert_same_rows, run_sql


def run_out_of_order(consumer, data_dir):
    """Run the consumer on out-of-order batches of notifications, then redeliver some as duplicates."""
    queue = make_queue(consumer.lake)
    messages_df = read_table(consumer.lake.spark, data_dir, "notifications")
    for _ in queue.replay(messages_df, F.hash("message_id"), n_lots=2):
        consumer.run(queue.stream())
    queue.send(messages_df.limit(40))
    consumer.run(queue.stream())


def test_object_inventory_is_independent_of_arrival_order(lake, odd_dir):
    inventory = ObjectInventory(lake)
    run_out_of_order(inventory, odd_dir)
    state_df = inventory.table.read().drop("sequencer", "record_no")
    assert_same_rows(
        state_df.toArrow(), run_sql(consumers_sql.STREAM_OBJECT_STATE, odd_dir)
    )


def test_upload_volume_does_not_double_count(lake, odd_dir):
    monitor = UploadVolumeMonitor(lake)
    run_out_of_order(monitor, odd_dir)
    assert_same_rows(
        monitor.table.read().toArrow(),
        run_sql(consumers_sql.STREAM_UPLOAD_VOLUME, odd_dir),
    )


def test_late_uploads_update_delivery_sessions(lake, odd_dir):
    tracker = DeliveryTracker(lake)
    run_out_of_order(tracker, odd_dir)
    assert_same_rows(
        tracker.deliveries().toArrow(),
        run_sql(consumers_sql.STREAM_DELIVERY_SESSIONS, odd_dir),
    )


def test_open_delivery_survives_restart_and_is_requested_once(spark, lake):
    queue = make_queue(lake)
    for keys, expected_requests in [
        ({0: "a/1.csv"}, []),
        ({120: "a/2.csv", 241: "a/3.csv"}, [(120, 2)]),
    ]:
        queue.send(make_upload_notifications(spark, keys))
        tracker = DeliveryTracker(lake)
        tracker.run(queue.stream())
        assert (
            collect_sorted_rows(tracker.requests.read(), "last_message_id", "n_uploads")
            == expected_requests
        )
    for _ in range(2):
        tracker.flush()
    assert collect_sorted_rows(
        tracker.requests.read(), "last_message_id", "n_uploads"
    ) == [(120, 2), (241, 1)]


def test_late_upload_supersedes_requests_of_affected_deliveries(spark, lake):
    queue = make_queue(lake)
    tracker = DeliveryTracker(lake)
    for keys, expected_requests in [
        (
            {0: "a/1.csv", 200: "a/2.csv", 400: "b/1.csv", 900: "c/1.csv"},
            [(0, 1), (200, 1), (400, 1)],
        ),
        ({100: "a/3.csv", 410: "b/2.csv"}, [(200, 3), (410, 2)]),
    ]:
        queue.send(make_upload_notifications(spark, keys))
        tracker.run(queue.stream())
        assert (
            collect_sorted_rows(tracker.requests.read(), "last_message_id", "n_uploads")
            == expected_requests
        )
    tracker.flush()
    assert collect_sorted_rows(tracker.requests.read()) == collect_sorted_rows(
        tracker.deliveries()
    )


def test_deduplication_uses_rocksdb_state_store(spark):
    lake = Lake.scratch(spark.newSession())
    lake.spark.conf.set("spark.sql.shuffle.partitions", "2")
    queue = make_queue(lake)
    queue.send(make_upload_notifications(lake.spark, {1: "a/1.csv"}))
    ArchiveConsumer(
        lake, "seen", deduplicate_stream(queue.stream(), "message_id")
    ).run()
    assert "RocksDBStateStoreProvider" in lake.storage.read_text(
        lake.state_path("seen", "progress/offsets/0")
    )


def test_raw_message_ids_are_stable_across_replay_and_increasing(
    spark, lake, tmp_path, monkeypatch
):
    put_file(tmp_path, "lines/1.txt", "same\n\nsame\n")
    put_file(tmp_path, "files/1.json", "{\r\n}\n")
    queue = make_queue(lake)
    raw_stream = read_raw_messages(
        spark, str(tmp_path / "lines"), str(tmp_path / "files")
    )
    original_send = queue.send
    monkeypatch.setattr(queue, "send", lambda *args: (original_send(*args), 1 / 0))
    with pytest.raises(ZeroDivisionError):
        MessageIntake(lake, queue).run(raw_stream)
    monkeypatch.undo()
    first_run_rows = collect_sorted_rows(queue.read())

    put_file(tmp_path, "lines/2.txt", "later")
    MessageIntake(lake, queue).run(raw_stream)
    assert sorted(row[2] for row in first_run_rows) == ["same", "same", "{\r\n}\n"]
    assert collect_sorted_rows(queue.read().where("message_id <= 3")) == first_run_rows
    assert collect_sorted_rows(
        queue.read().where("message_id > 3"), "message_id", "body"
    ) == [(4, "later")]


def test_handler_error_propagates_and_batch_is_replayed(spark, lake):
    queue = make_queue(lake)
    seen_batches = []
    error = KeyError("handler")

    def handler(batch_df, batch_id):
        seen_batches.append((batch_id, [row.message_id for row in batch_df.collect()]))
        if len(seen_batches) == 1:
            raise error

    queue.send(make_upload_notifications(spark, {1: "a/1.csv"}))
    with pytest.raises(KeyError) as exc_info:
        consume(queue.stream(), handler, lake.path("progress"))
    queue.send(make_upload_notifications(spark, {2: "a/2.csv"}))
    consume(queue.stream(), handler, lake.path("progress"))
    assert exc_info.value is error
    assert seen_batches == [(0, [1]), (0, [1]), (1, [2])]


def test_polling_consumer_processes_messages_sent_after_start(spark, lake):
    queue = make_queue(lake)
    batch_received = threading.Event()
    args = (queue.stream(), lambda *_: batch_received.set(), lake.path("progress"), 0.2)
    consumer_thread = threading.Thread(target=consume, args=args, daemon=True)
    consumer_thread.start()
    assert not batch_received.wait(1)
    queue.send(make_upload_notifications(spark, {1: "a/1.csv"}))
    assert batch_received.wait(60)
    for query in spark.streams.active:
        query.processAllAvailable()
        query.stop()
    consumer_thread.join(60)
    assert not consumer_thread.is_alive()


def test_restarts_wait_ten_seconds_and_respect_max_restarts(monkeypatch):
    delays = []
    monkeypatch.setattr("quayside.streaming.consumer.sleep", delays.append)
    with pytest.raises(ZeroDivisionError):
        run_with_restarts(lambda: 1 / 0, max_restarts=2)
    assert delays == [10, 10]


def test_sweep_reconciles_registry_and_next_sweep_finds_nothing(spark, lake):
    listing_df = make_store(
        spark, {"a/lost +%é.csv": ["x"], "a/seen.csv": ["y"], "a/other.json": ["z"]}
    ).listing()
    queue, registry = make_queue(lake), Register(lake)
    registration = Registration(lake, registry)
    queue.send(make_upload_notifications(spark, {1: "a/seen.csv", 2: "a/other.json"}))
    for expected in [[("ingest/a/lost +%é.csv",)], []]:
        registration.run(queue.stream())
        assert (
            collect_sorted_rows(sweep(listing_df, registry, queue), "full_file_path")
            == expected
        )
    assert collect_sorted_rows(registry.read()) == [("etag0",), ("etag1",)]
    assert collect_sorted_rows(
        registration.quarantine.read(), "message_id", "reason"
    ) == [(2, "not_csv")]


def test_each_file_is_appended_atomically_and_exactly_once(spark, lake, monkeypatch):
    valid_lines = ["n", "1", "1"]
    files = [valid_lines, ["n", "2", "x"], valid_lines, ["n,m"], [], ["n", "3"]]
    store = make_store(
        spark, {f"lab/in/counts.{n}.csv": lines for n, lines in enumerate(files)}
    )
    queue = make_queue(lake, SCHEMAS["store_objects"])
    consumer = FolderAppendConsumer(lake, store, "lab.counts", {"n": "bigint"})
    queue.send(store.listing().where("object_id <= 2"))
    fail_once(monkeypatch, consumer.files, "append")
    with pytest.raises(InterruptedError):
        consumer.run(queue.stream())
    queue.send(store.listing().where("object_id > 2"))
    consumer.run(queue.stream())

    assert collect_sorted_rows(consumer.table.read()) == [
        (1, 2, 1),
        (1, 3, 1),
        (6, 2, 3),
    ]
    outcomes = [
        outcome
        for _, outcome in collect_sorted_rows(
            consumer.files.read(), "object_id", "outcome"
        )
    ]
    assert outcomes == [
        "appended",
        "bad_value",
        "resent",
        "wrong_column_count",
        "empty",
        "appended",
    ]


@pytest.mark.parametrize("batch_size", [1, 3, None])
def test_first_copy_of_duplicate_file_is_appended_for_any_batch_size(
    spark, lake, batch_size
):
    store = make_store(
        spark, {f"lab/in/counts.{n}.csv": ["n", str(n % 3)] for n in range(4)}
    )
    queue = make_queue(lake, SCHEMAS["store_objects"])
    for object_id in (4, 2, 3, 1):
        queue.send(store.listing().where(F.col("object_id") == object_id))
    consumer = FolderAppendConsumer(lake, store, "lab.counts", {"n": "bigint"})
    consumer.run(queue.stream(), batch_size=batch_size)
    assert collect_sorted_rows(consumer.table.read(), "object_id", "n") == [
        (1, 0),
        (2, 1),
        (3, 2),
    ]
