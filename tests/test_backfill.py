"""Tests for partitioning records by feed in a backfill. All files are synthetic, and some are deliberately malformed."""

from pathlib import Path

import pytest

from quayside import settings
from quayside.batch.backfill import backfill
from quayside.operators.parts import stored_in_parts
from quayside.sinks.lake import Lake
from quayside.sources.store import TableStore
from quayside.sources.tables import SCHEMAS
from tests.support.builders import make_df, collect_sorted_rows, make_store
from tests.support.stages import collect_stage_metrics


def test_input_row_count_is_independent_of_feed_count(spark, tmp_path):
    def count_input_rows(n_feeds):
        source_store = make_store(
            spark,
            {
                f"a/v{i}/t{i % n_feeds}.csv": ["n", *map(str, range(500))]
                for i in range(8)
            },
        )
        source_store.all_records().drop("block_no").repartition(8).write.parquet(
            path := f"{tmp_path}/{n_feeds}"
        )
        store = TableStore(source_store.listing(), spark.read.parquet(path))
        return sum(
            stage.inputRecords()
            for stage in collect_stage_metrics(
                spark, lambda: backfill(Lake.scratch(spark), store)
            )
        )

    assert count_input_rows(8) == count_input_rows(1) > 0


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_null_duplicate_and_empty_rows_are_routed_correctly_or_dropped(
    request, session
):
    spark = request.getfixturevalue(session)
    files = {
        "a/v1/mixed.csv": ["", "Id;note", "1;x", None, "", '2;"y;""z"'],
        "a/v2/mixed.csv": ["extra,ID", "true,3"],
        "a/v1/bare.csv": ["only"],
        "a/v1/ragged.csv": ["p,q", "1", "1,2", "1,2,3"],
        "a/v1/void.csv": [],
    }
    source_store = make_store(spark, files)
    lake = Lake.scratch(spark)
    listing_df = source_store.listing().union(
        source_store.listing().where("object_id IN (2, 4)")
    )
    dirty_df = make_df(
        spark,
        [(None, 1, "9;n"), (1, None, "8;n"), (1, 3, "1;x"), (99, 1, "u")],
        SCHEMAS["csv_records"],
    )

    outcomes_df = backfill(
        lake,
        TableStore(
            listing_df, source_store.all_records().drop("block_no").union(dirty_df)
        ),
    )
    assert collect_sorted_rows(outcomes_df, "name", "status") == [
        ("a.bare", "loaded"),
        ("a.mixed", "loaded"),
    ]
    assert collect_sorted_rows(lake.table("a.bare"), "only") == []
    assert collect_sorted_rows(lake.table("a.mixed")) == [
        *[(None, 1, "x", 1)] * 2,
        (None, 2, 'y;"z', 1),
        *[(True, 3, None, 2)] * 2,
    ]
    invalid_files_df = spark.read.parquet(lake.state_path("backfill", "unsound-files"))
    assert collect_sorted_rows(
        invalid_files_df, "object_id", "reason", "first_bad_no", "n_records", "n_bad"
    ) == [
        *[(4, "too_few", 2, 3, 2)] * 2,
        (5, "empty", None, 0, 0),
    ]


def test_empty_store_produces_no_tables(spark, lake):
    assert backfill(lake, make_store(spark, {})).isEmpty()


def test_many_partitions_are_staged_without_sorting_and_cleaned_up(spark):
    df = spark.range(0, 700, 1, 2).selectExpr("id", "id % 70 AS part_no")
    shared_dir = Path(settings.get_shared_dir(spark).removeprefix("file:"))

    def stage_and_read_partitions():
        with stored_in_parts(df, "part_no", range(71)) as read_partition:
            assert len(list(shared_dir.glob("_pending-*/part_no=*"))) == 70
            for part_no in (0, 31, 32, 69):
                assert sorted(
                    row.id for row in read_partition(part_no).collect()
                ) == list(range(part_no, 700, 70))
            assert read_partition(70).isEmpty()

    assert not any(
        stage.peakExecutionMemory() or stage.shuffleWriteBytes()
        for stage in collect_stage_metrics(spark, stage_and_read_partitions)
    )
    assert not list(shared_dir.glob("_pending-*"))
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
