"""Tests that operators which spread hot keys and large groups across tasks match their plain Spark equivalents."""

import random
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quayside import settings
from quayside.batch.convert import compact, convert_objects
from quayside.operators import inference
from quayside.operators.components import label_components
from quayside.operators.csv_files import read_headers
from quayside.operators.joins import anti_join_history, lookup_join
from quayside.operators.multiline import assemble_records
from quayside.operators.ordering import OrderedRows
from quayside.operators.pinning import pin
from quayside.sinks.lake import Lake
from quayside.sources.file_store import FileStore
from quayside.sources.store import filter_records_by_objects
from quayside.sources.tables import read_table
from tests.support.builders import (
    make_df,
    list_parquet_files,
    put_file,
    collect_sorted_rows,
    make_store,
)
from tests.support.stages import collect_stage_metrics


def make_skewed_df(spark, n_rows):
    """Build a skewed DataFrame: a third of the rows have key 0, some have a null key, and the rest span 50 keys."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 17 = 0 THEN NULL ELSE id % 50 END AS key"
    )
    return spark.range(n_rows).selectExpr(
        key_expr, "id * id AS place", "id % 7 AS value"
    )


def get_physical_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(strained_spark, how):
    fact_df = make_skewed_df(strained_spark, 600).drop("place")
    dim_df = make_df(
        strained_spark,
        [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (99, "e")],
        "key INT, label STRING",
    )
    assert collect_sorted_rows(
        lookup_join(fact_df, dim_df, "key", how)
    ) == collect_sorted_rows(fact_df.join(dim_df, "key", how))


def test_salted_lookup_spreads_hot_key_across_all_partitions(strained_spark):
    fact_df = make_skewed_df(strained_spark, 3000)
    joined_df = lookup_join(fact_df, fact_df.groupBy("key").count(), "key")
    assert (
        joined_df.select("key", F.spark_partition_id())
        .where("key = 0")
        .distinct()
        .count()
        == 3
    )


def test_lookup_join_broadcasts_only_tables_below_size_threshold(spark, capsys):
    session = spark.newSession()
    session.conf.set(settings.BROADCAST_BYTES_CONF, "10000")
    fact_df = make_skewed_df(session, 100)
    small_df, large_df = (
        pin(session.range(50).selectExpr("id AS key", f"repeat('x', {n}) AS text"))
        for n in (1, 1000)
    )
    assert "SortMergeJoin" not in get_physical_plan(
        lookup_join(fact_df, small_df, "key"), capsys
    )
    assert "SortMergeJoin" in get_physical_plan(
        lookup_join(fact_df, large_df, "key"), capsys
    )


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_anti_join_ignores_nulls_and_duplicates_in_history(request, session):
    spark = request.getfixturevalue(session)
    candidates_df = make_df(spark, [("a",), ("A",), ("",)], "key STRING")
    history_df = make_df(spark, [("a",), ("a",), (None,), ("b",)], "key STRING")
    assert collect_sorted_rows(anti_join_history(candidates_df, history_df, "key")) == [
        ("",),
        ("A",),
    ]


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_rows_match_window_functions(spark, keys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "20")
    df = make_skewed_df(session, 900).dropna()
    predicate = ~F.col("place").between(100**2, 700**2)
    ordered = OrderedRows.of(df, keys, ["place"])
    rows = (
        ordered.with_row_number("n")
        .rows.select("n", F.spark_partition_id().alias("task"))
        .collect()
    )
    assert max(Counter(row.task for row in rows).values()) < 1.5 * len(rows) / 20

    actual = (
        ordered.with_running_sum(F.col("value"), "so_far", "total")
        .where(predicate)
        .with_previous(F.col("place"), "before")
        .with_next(F.col("place"), "after")
    )
    window = Window.partitionBy(*keys).orderBy("place")
    expected = (
        df.withColumn("so_far", F.sum("value").over(window))
        .withColumn("total", F.sum("value").over(Window.partitionBy(*keys)))
        .where(predicate)
        .withColumns(
            {
                "before": F.lag("place").over(window),
                "after": F.lead("place").over(window),
            }
        )
    )
    assert collect_sorted_rows(actual.rows, *expected.columns) == collect_sorted_rows(
        expected
    )


def test_lines_between_stray_quotes_are_counted_but_not_concatenated(strained_spark):
    # Synthetic input: two inch marks far apart, a valid quoted field spanning two lines, a record with an
    # extra field, and an unclosed quote.
    lines = ['1,5" disk', *["2,plain"] * 300, '3,8" disk', '4,"real', 'field"']
    lines += ['6,"too', *["wide"] * 300, '",x', '5,"cut', *["off"] * 300]
    df = make_df(
        strained_spark,
        [(1, n, line) for n, line in enumerate(lines)],
        "file INT, line_no INT, line STRING",
    )
    assert sorted(
        collect_sorted_rows(
            assemble_records(df, ["file"], ",", 2), "line", "n_lines", "is_closed"
        )
    ) == [
        ('1,5" disk', 302, True),
        ('4,"real\nfield"', 2, True),
        ('5,"cut', 301, False),
        ('6,"too', 302, True),
    ]


def test_per_file_sample_limit_is_applied_before_shuffle(
    spark, sample_dir, capsys, monkeypatch
):
    records_df = read_table(spark, sample_dir, "csv_records")
    monkeypatch.setattr(inference, "pin", lambda df: df)
    assert "101, Partial" in get_physical_plan(
        inference.with_sample_end(records_df, read_headers(records_df)), capsys
    )


def test_small_object_id_filter_is_pushed_down_to_scan(spark, sample_dir, capsys):
    object_ids_df = spark.range(3, 5).toDF("object_id")
    plan = get_physical_plan(
        filter_records_by_objects(
            read_table(spark, sample_dir, "csv_records"), object_ids_df
        ),
        capsys,
    )
    assert "PushedFilters: [In(object_id, [3,4])]" in plan


def count_shuffled_rows(spark, action):
    """Run ``action`` and return the number of shuffle records written by each stage."""
    return [
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    ]


@pytest.mark.parametrize(
    ("may_broadcast", "real_files", "n_shuffles"),
    [(False, False, 1), (False, True, 1), (True, True, 0)],
)
def test_conversion_shuffles_records_at_most_once(
    spark, tmp_path, may_broadcast, real_files, n_shuffles
):
    session = spark.newSession()
    session.conf.set(settings.HOT_KEY_ROWS_CONF, "1000")
    session.conf.set(
        "spark.sql.autoBroadcastJoinThreshold", "1m" if may_broadcast else "-1"
    )
    files = {
        f"a/{size}.csv": ["n", *map(str, range(size))] for size in (6000, 2999, 1000, 1)
    }
    for key, lines in files.items():
        put_file(tmp_path, f"ingest/{key}", "\n".join(lines))
    store = (
        FileStore(session, str(tmp_path)) if real_files else make_store(session, files)
    )

    def convert():
        converted_df = convert_objects(
            Lake.scratch(session), store, store.listing(), "out"
        )
        assert sum(row.n_rows for row in converted_df.collect()) == 10_000

    assert sum(count_shuffled_rows(session, convert)) // 10_000 == n_shuffles


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    chain = random.Random(1).sample(range(500), 500)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(500, 700)),
        (700, 700),
    ]
    nodes_df = spark.range(703).toDF("node")
    labelled_df = label_components(
        nodes_df, make_df(spark, edges, "a BIGINT, b BIGINT"), "node"
    )
    stats_df = (
        labelled_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert sorted(collect_sorted_rows(stats_df)) == [
        (0, 499, 500),
        (500, 699, 200),
        (700, 700, 1),
        (701, 701, 1),
        (702, 702, 1),
    ]


def test_compaction_splits_only_large_partitions(spark, lake):
    df = make_skewed_df(spark, 3000).where("key IS NULL OR key < 2")
    compacted_df = compact(lake, df, "compacted.rows", "key", rows_per_file=200)
    assert collect_sorted_rows(compacted_df, *df.columns) == collect_sorted_rows(df)
    partition_dirs = [
        file.parent.name for file in list_parquet_files(lake, "compacted")
    ]
    assert partition_dirs.count("key=1") == 1
    assert 1 < partition_dirs.count("key=0") <= 5


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        settings.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
