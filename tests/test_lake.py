"""Check that tables are published atomically and that a run deletes only data it created."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from quayside.sinks.batch_log import BatchLog, IncrementalTable
from quayside.sinks.catalog_lake import open_lake
from quayside.sinks.keyed_table import KeyedTable
from quayside.sinks.lake import Lake, TableExistsError
from quayside.sinks.register import Register
from quayside.sources.queue import FolderQueue
from quayside.streaming.upserts import StreamingUpsert
from tests.support.builders import (
    fail_once,
    make_df,
    local_path,
    list_parquet_files,
    put_file,
    collect_sorted_rows,
)


def make_failing_df(spark):
    return spark.range(0, 100, 1, 4).selectExpr(
        "IF(id = 99, raise_error('boom'), id) AS id"
    )


def simulate_restart(lake):
    """Return a lake on the same storage with an empty catalog, as a new run would see it."""
    return Lake(lake.spark, lake.root, f"{lake.prefix}later_")


def test_publish_rejects_duplicate_name_case_insensitively(spark, lake):
    lake.publish(spark.range(2), "sales.orders_20", "sales/20/Orders")
    for target_lake in (lake, simulate_restart(lake)):
        with pytest.raises(TableExistsError):
            target_lake.publish(spark.range(5), "SALES.Orders_20", "sales/20/orders")
    assert collect_sorted_rows(
        spark.sql(f"SELECT * FROM {lake.sql_name('sales.orders_20')}")
    ) == [(0,), (1,)]
    assert [folder.name for folder in local_path(lake, "sales/20").iterdir()] == [
        "Orders"
    ]


@pytest.mark.parametrize(
    ("name", "location"),
    [
        *((name, None) for name in ["plain", "a.b.c", "1a.b", "a.b_", "a.b`"]),
        *(("a.b", location) for location in ["../a", "a//b", "a\n"]),
    ],
)
def test_publish_rejects_unsafe_names_and_locations(spark, lake, name, location):
    with pytest.raises(ValueError):
        lake.publish(spark.range(1), name, location)


def test_failed_publish_is_rolled_back(spark, lake):
    with pytest.raises(Exception, match="boom"):
        lake.publish(make_failing_df(spark), "a.t")
    assert not lake.in_catalog("a.t")
    assert list_parquet_files(lake, "a") == []
    assert lake.publish(spark.range(1), "a.t").count() == 1


def test_replace_updates_schema_and_rolls_back_on_failure(spark, lake):
    lake.replace(spark.range(3), "a.t")
    lake.replace(
        lake.table("a.t").where("id = 0").selectExpr("string(id) AS text"), "a.t"
    )
    with pytest.raises(Exception, match="boom"):
        lake.replace(make_failing_df(spark), "a.t")
    assert collect_sorted_rows(lake.table("a.t")) == [("0",)]
    assert list(local_path(lake, "a/t").iterdir()) == [
        local_path(lake, lake.receipt("a.t").folder)
    ]


def test_replace_interrupted_before_catalog_update_completes_on_read(
    spark, lake, monkeypatch
):
    lake.publish(spark.range(3), "a.t")
    fail_once(monkeypatch, lake, "register")
    with pytest.raises(InterruptedError):
        lake.replace(spark.range(1), "a.t")
    assert collect_sorted_rows(lake.table("a.t")) == [(0,)]
    fail_once(monkeypatch, lake, "register")
    assert collect_sorted_rows(lake.table("a.t")) == [(0,)]


def test_superseded_data_from_previous_run_is_listed_but_not_deleted(spark, lake):
    lake.publish(spark.range(3), "a.t")
    old_folder = lake.receipt("a.t").folder
    restarted_lake = simulate_restart(lake)
    restarted_lake.replace(spark.range(1), "a.t")
    assert collect_sorted_rows(restarted_lake.superseded()) == [("a.t", old_folder)]
    assert not restarted_lake.storage.discard(restarted_lake.path(old_folder))
    assert list_parquet_files(lake, old_folder)


def test_recovery_restores_only_committed_tables(spark, lake, monkeypatch):
    lake.publish(spark.range(3), "a.replaced")
    lake.replace(
        spark.range(2).selectExpr("id", "id AS part"),
        "a.replaced",
        partition_by=["part"],
    )
    lake.publish(spark.range(0), "b.empty")
    fail_once(monkeypatch, lake.storage, "create_text")
    with pytest.raises(InterruptedError):
        lake.publish(spark.range(3), "a.unfinished")

    restarted_lake = simulate_restart(lake)
    files_before = list_parquet_files(lake, "")
    for _ in range(2):
        assert collect_sorted_rows(restarted_lake.recover(), "name") == [
            ("a.replaced",),
            ("b.empty",),
        ]
    assert collect_sorted_rows(spark.table(restarted_lake.sql_name("a.replaced"))) == [
        (0, 0),
        (1, 1),
    ]
    assert spark.table(restarted_lake.sql_name("b.empty")).dtypes == [("id", "bigint")]
    assert list_parquet_files(lake, "") == files_before


def test_unmount_preserves_data_files(spark, lake, tmp_path):
    folder = str(tmp_path / "it's here")
    spark.range(3).write.parquet(folder)
    lake.mount("par.numbers", folder)
    assert lake.table("par.numbers").count() == 3
    lake.drop_namespace_if_empty("par")
    lake.unmount("par.numbers")
    lake.drop_namespace_if_empty("par")
    assert not spark.catalog.databaseExists(f"{lake.prefix}par")
    assert spark.read.parquet(folder).count() == 3


def test_mount_does_not_replace_published_or_managed_table(spark, lake, tmp_path):
    lake.publish(spark.range(1), "a.published")
    spark.range(1).write.saveAsTable(lake.sql_name("a.managed"))
    for name in ("a.published", "a.managed"):
        with pytest.raises(TableExistsError):
            lake.mount(name, str(tmp_path), "id BIGINT")
        assert collect_sorted_rows(lake.table(name)) == [(0,)]


def test_tables_use_snappy_compression_and_bounded_row_groups(spark, lake):
    lake.publish(spark.range(0, 250_000, 1, 1), "a.t")
    footer = pq.read_metadata(*list_parquet_files(lake, "a"))
    assert [footer.row_group(n).num_rows for n in range(footer.num_row_groups)] == [
        100_000,
        100_000,
        50_000,
    ]
    assert footer.row_group(0).column(0).compression == "SNAPPY"


def test_export_copies_table_with_normalised_types(spark, lake):
    lake.publish(spark.range(2).selectExpr("array(id) AS ids"), "a.t")
    lake.export("a.t", lake.sql_name("a.copy"), provider="orc")
    assert collect_sorted_rows(lake.table("a.copy")) == [("[0]",), ("[1]",)]


@pytest.mark.parametrize("catalog", [None, "spark_catalog"])
def test_table_in_configured_format_is_published_once_and_recoverable(
    spark, lake, catalog
):
    orc_lake, restarted_lake = (
        open_lake(spark, lake.root, catalog, "orc", lake.prefix + suffix)
        for suffix in ("", "later_")
    )
    with pytest.raises(Exception, match="boom"):
        orc_lake.publish(make_failing_df(spark), "a.t")
    orc_lake.publish(spark.range(2).toDF("token"), "a.t", properties={"job": "test"})
    with pytest.raises(TableExistsError):
        orc_lake.publish(spark.range(5), "a.t")
    restarted_lake.recover()
    for reader in (orc_lake, restarted_lake):
        assert (reader.format_of("a.t"), collect_sorted_rows(reader.table("a.t"))) == (
            "orc",
            [(0,), (1,)],
        )
        assert reader.receipt("a.t").properties == {"job": "test"}
    assert list(local_path(lake, orc_lake.receipt("a.t").folder).glob("*.orc"))
    assert list_parquet_files(lake, "") == []


def test_table_rejected_by_catalog_is_rolled_back_and_does_not_block_recovery(
    spark, lake, tmp_path
):
    unprefixed_lake = Lake(spark, str(tmp_path))
    with pytest.raises(AnalysisException):
        unprefixed_lake.publish(spark.range(1), "global_temp.t")
    assert unprefixed_lake.receipts().isEmpty()
    assert list_parquet_files(unprefixed_lake, "") == []

    prefixed_lake = Lake(spark, unprefixed_lake.root, lake.prefix)
    for name in ("global_temp.t", f"{lake.prefix}a.t"):
        prefixed_lake.publish(spark.range(1), name)
    assert collect_sorted_rows(unprefixed_lake.recover(), "name") == [
        (f"{lake.prefix}a.t",)
    ]


def test_mounted_csv_folder_is_queryable_until_unmounted(spark, lake, tmp_path):
    put_file(tmp_path, "a.csv", 'n;note\n007;"two\nlines, ""quoted"""\n')
    put_file(tmp_path, "b.csv", "other;names\n2\n")
    lake.mount_csv("raw.notes", str(tmp_path), ["id", "text"], delimiter=";")
    result_df = spark.sql(f"SELECT id, text FROM {lake.sql_name('raw.notes')}")
    assert collect_sorted_rows(result_df) == [
        ("007", 'two\nlines, "quoted"'),
        ("2", None),
    ]
    lake.unmount("raw.notes")
    assert not lake.in_catalog("raw.notes")
    assert len(list(tmp_path.iterdir())) == 2


def test_registry_deduplicates_etags_across_batches(spark, lake):
    def make_etags_df(*values):
        return make_df(spark, [(value,) for value in values], "etag STRING")

    registry = Register(lake, start_from=make_etags_df("old", "old", None))
    assert collect_sorted_rows(
        registry.add(make_etags_df("a", "b", "old", "x" * 51))
    ) == [("a",), ("b",)]
    reopened = Register(simulate_restart(lake), start_from=make_etags_df("ignored"))
    assert collect_sorted_rows(reopened.add(make_etags_df("b", ""))) == [("",)]
    assert collect_sorted_rows(reopened.add(make_etags_df("a", "b"))) == []
    assert collect_sorted_rows(reopened.read()) == collect_sorted_rows(
        make_etags_df("", "a", "b", "old", "old", None)
    )


def test_merge_is_atomic_and_idempotent(spark, lake, monkeypatch):
    lake.publish(
        make_df(
            spark, [(1, 5, "first"), (2, 5, "first")], "id INT, at INT, text STRING"
        ),
        "a.t",
    )
    table = KeyedTable(lake, "a.t", key="id", changed_at="at")
    changes = [(1, 5, "tie", 10), (2, 6, None, 11), (None, 9, "no key", 12)]
    staged_df = make_df(spark, changes, "id INT, at INT, text STRING, row_id BIGINT")
    fail_once(monkeypatch, lake.storage, "create_text")
    with pytest.raises(InterruptedError):
        table.merge(staged_df)
    assert collect_sorted_rows(table.read()) == [
        (1, 5, "first", None),
        (2, 5, "first", None),
    ]
    for _ in range(2):
        assert collect_sorted_rows(table.merge(staged_df)) == [
            (1, 5, "first", None),
            (2, 6, None, 11),
        ]
    assert collect_sorted_rows(table.rejected(staged_df), "row_id", "reason") == [
        (12, "no_key")
    ]


def test_small_batches_are_visible_immediately_and_compacted_at_max_batches(
    spark, lake
):
    lake.publish(
        spark.range(50_000).selectExpr("id", "0 AS at", "md5(string(id)) AS text"),
        "a.t",
    )
    table = KeyedTable(lake, "a.t", key="id", changed_at="at", max_batches=3)
    files_before = list_parquet_files(lake, "a")
    for changed_at, expected_text, is_rewritten in [
        (2, "v2", False),
        (1, "v2", False),
        (3, "v3", True),
    ]:
        table.add(
            make_df(
                spark,
                [(7, changed_at, f"v{changed_at}", changed_at)],
                "id BIGINT, at INT, text STRING, row_id BIGINT",
            )
        )
        assert collect_sorted_rows(table.read().where("id = 7"), "text") == [
            (expected_text,)
        ]
        assert (list_parquet_files(lake, "a") != files_before) == is_rewritten
    assert (
        lake.table("a.t").count(),
        lake.table("a.t").where("text = 'v3'").count(),
    ) == (50_000, 1)


@pytest.mark.parametrize("is_interrupted", [False, True])
def test_drained_stream_flushes_all_upserts_to_catalog_table(
    spark, lake, monkeypatch, is_interrupted
):
    lake.publish(
        spark.range(50_000).selectExpr("id", "0 AS at", "md5(string(id)) AS text"),
        "a.t",
    )
    changes = [(-1, 1, "new", 1), (7, 1, "changed", 2)]
    staged_df = make_df(spark, changes, "id BIGINT, at INT, text STRING, row_id BIGINT")
    consumer = StreamingUpsert(
        KeyedTable(lake, "a.t", key="id", changed_at="at"), staged_df.schema
    )
    queue = FolderQueue(spark, lake.path("queue"), staged_df.schema)
    queue.send(staged_df)
    if is_interrupted:
        fail_once(monkeypatch, lake, "replace")
        with pytest.raises(InterruptedError):
            consumer.run(queue.stream())
    consumer.run(queue.stream())
    published_df = spark.sql(f"SELECT * FROM {lake.sql_name('a.t')}")
    assert (
        published_df.count(),
        collect_sorted_rows(published_df.where("at = 1")),
    ) == (50_001, changes)

    files_before = list_parquet_files(lake, "a")
    consumer.run(queue.stream())
    assert list_parquet_files(lake, "a") == files_before


def test_incremental_table_counts_each_batch_once_across_snapshots(spark, lake):
    log = BatchLog(spark, lake.path("totals"), "key STRING, n BIGINT")
    table = IncrementalTable(
        log, lambda df: df.groupBy("key").agg(F.sum("n").alias("n")), snapshot_every=2
    )
    assert collect_sorted_rows(table.read()) == []
    for batch_id in [0, 1, 1, 2, 2, 3, 4]:
        table.update(make_df(spark, [("a", 1)], "key STRING, n BIGINT"), batch_id)
        assert collect_sorted_rows(table.read()) == [("a", batch_id + 1)]


def test_compacted_log_returns_each_batch_once_from_fewer_files(spark, lake, tmp_path):
    log = BatchLog(spark, lake.path("log"), "id BIGINT", pack_size=2)
    assert collect_sorted_rows(log.read()) == []
    batch_ids = [0, 1, 2, 10, 11, 12, 13]
    for batch_id in batch_ids:
        log.append(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
    log.append(spark.range(99), 2)
    with pytest.raises(ValueError, match="packed"):
        log.append(spark.range(99), 5)

    assert sorted(collect_sorted_rows(log.read())) == [
        (batch_id,) for batch_id in batch_ids
    ]
    assert len(log.read().inputFiles()) == 3
    assert sorted(collect_sorted_rows(log.read_before(12, since=2))) == [
        (2,),
        (10,),
        (11,),
    ]
    assert collect_sorted_rows(log.read_batch(1)) == [(1,)]
    streamed_ids = []
    writer = log.stream().writeStream.foreachBatch(
        lambda batch_df, _: streamed_ids.extend(row.id for row in batch_df.collect())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path)
    ).awaitTermination()
    assert sorted(streamed_ids) == batch_ids


def test_interrupted_compaction_loses_no_data_and_resumes_on_next_batch(
    spark, lake, monkeypatch
):
    def raise_os_error(_):
        raise OSError("stopped")

    log = BatchLog(spark, lake.path("log"), "id BIGINT", pack_size=2)
    log.append(spark.range(0, 1), 0)
    monkeypatch.setattr(log, "_pack_folder", raise_os_error)
    with pytest.raises(OSError, match="stopped"):
        log.append(spark.range(1, 2), 1)
    log = BatchLog(spark, log.folder, "id BIGINT", pack_size=2)
    assert collect_sorted_rows(log.read()) == [(0,), (1,)]
    log.append(spark.range(0), 2)
    assert (collect_sorted_rows(log.read()), len(log.read().inputFiles())) == (
        [(0,), (1,)],
        1,
    )


def test_storage_lists_names_with_special_characters(lake, tmp_path):
    names = sorted(["a b", "é%20", "_x", "line\nbreak", "[1]"])
    assert lake.storage.names(str(tmp_path)) == []
    for name in names:
        (tmp_path / name).mkdir()
    assert lake.storage.names(str(tmp_path)) == names
