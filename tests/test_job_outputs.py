"""Tests for the side outputs that jobs and CLI commands write to the lake."""

import pytest
import yaml

from quayside import cli, settings
from quayside.batch import feed_merge
from quayside.operators import meanings
from quayside.operators.declared import TypeMismatchError, validate_column_names
from quayside.operators.notifications import RejectedMessageError
from quayside.plans import csv_reading, ingestion, messages, registry, stewardship
from quayside.sinks.lake import Lake
from quayside.sources.tables import SCHEMAS, read_table
from tests.support.builders import (
    fail_once,
    make_df,
    local_path,
    put_file,
    collect_sorted_rows,
    make_store,
    make_upload_notifications,
)
from tests.support.odd_tables import make_upload_body


@pytest.fixture
def job_lake(lake, monkeypatch):
    """Redirect the built-in jobs to write to this test's lake."""
    monkeypatch.setattr(Lake, "of_session", lambda _spark: lake)
    return lake


@pytest.fixture(scope="module")
def small_dir(spark, tmp_path_factory):
    """Build a dataset of three files with one malformed record each and a valid file with an upload notification."""
    store = make_store(
        spark,
        {
            "pharmacy/a/dispensed.csv": [
                "a;b;c;d;e;f",
                "1;2;3,5;31/01/2025;Y;x",
                "1;2;3.5;31/01/2025;Y;x",
            ],
            "sensors/a/readings.csv": [
                "a,b,c,d,e",
                "1,2025-01-01,heat,2,true",
                "x,2025-01-01,heat,2,true",
            ],
            "wards/a/episodes.csv": ["episode_id,cost", "1"],
            "Transport/inbox/No.csv": ["call id,2025", "7,x"],
        },
    )
    data_dir = tmp_path_factory.mktemp("small")
    uploads_df = make_upload_notifications(spark, {1: "Transport/inbox/No.csv"})
    tables = {
        "store_objects": store.listing(),
        "csv_records": store.all_records(),
        "notifications": uploads_df,
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("job", "table", "columns", "expected"),
    [
        (
            csv_reading.csv_split_records,
            "csv_records",
            ["reason", "line"],
            ("too_few", "1"),
        ),
        (
            csv_reading.csv_declared_formats,
            "pharmacy_dispensed",
            ["record_no", "status"],
            (3, "bad_value"),
        ),
        (
            csv_reading.folder_compaction,
            "sensor_readings",
            ["record_no", "reason"],
            (3, "bad_value"),
        ),
        (
            stewardship.feed_union_by_name,
            "wards_episodes",
            ["object_key"],
            ("wards/a/episodes.csv",),
        ),
    ],
)
def test_job_quarantines_rejected_input(
    spark, job_lake, small_dir, job, table, columns, expected
):
    job(spark, small_dir)
    assert collect_sorted_rows(job_lake.table(f"quarantine.{table}"), *columns) == [
        expected
    ]


def test_string_table_is_queryable_until_unmounted(spark, job_lake, small_dir):
    csv_reading.csv_string_table(spark, small_dir)
    view = job_lake.view_name("raw.transport_calls")
    assert collect_sorted_rows(
        spark.sql(f"SELECT call_id, called_at, remark FROM {view}")
    ) == [("7", "x", None)]
    job_lake.unmount("raw.transport_calls")
    assert not spark.catalog.tableExists(view)


def test_source_catalog_export_writes_valid_yaml(spark, job_lake, small_dir):
    ingestion.source_catalog_export(spark, small_dir)
    columns = [
        {"name": "call_id", "data_type": "bigint"},
        {"name": "2025", "data_type": "string"},
    ]
    document = yaml.safe_load(
        (local_path(job_lake, "source-files") / "transport.yml").read_text()
    )
    assert document == {
        "sources": [
            {"name": "transport", "tables": [{"name": "no_20", "columns": columns}]}
        ]
    }


def test_saved_classifier_reproduces_predictions_and_reported_accuracy(
    spark, job_lake, sample_dir
):
    predictions_df = stewardship.column_meaning_classifier(spark, sample_dir)
    features_df = meanings.extract_column_features(
        read_table(spark, sample_dir, "csv_records")
    )
    assert collect_sorted_rows(
        meanings.predict(features_df, job_lake.table("stewardship.meaning_model"))
    ) == collect_sorted_rows(predictions_df)
    labels_df = read_table(spark, sample_dir, "column_labels").where(
        "fold = 'test' AND meaning IS NOT NULL"
    )
    is_correct = [
        row.meaning == row.predicted
        for row in labels_df.join(predictions_df, meanings.COLUMN_KEY).collect()
    ]
    assert collect_sorted_rows(job_lake.table("stewardship.meaning_accuracy")) == [
        (len(is_correct), sum(is_correct) / len(is_correct))
    ]


def test_rejected_messages_are_quarantined_with_their_body(spark, job_lake, odd_dir):
    with pytest.raises(RejectedMessageError):
        messages.notification_validation(spark, odd_dir, strict=True)
    rejected_df = messages.notification_validation(spark, odd_dir).where(
        "status <> 'ok'"
    )
    notifications_df = spark.read.parquet(f"{odd_dir}/notifications.parquet").distinct()
    quarantined = collect_sorted_rows(
        job_lake.table("quarantine.notifications"), "message_id", "reason", "body"
    )
    assert quarantined == collect_sorted_rows(
        rejected_df.join(notifications_df, "message_id"), "message_id", "status", "body"
    )


def test_strict_cast_publishes_nothing_and_lenient_cast_quarantines_invalid_rows(
    spark, job_lake, odd_dir
):
    with pytest.raises(TypeMismatchError):
        csv_reading.cast_to_schema(spark, odd_dir, strict=True)
    assert job_lake.receipts().isEmpty()
    result_df = csv_reading.cast_to_schema(spark, odd_dir)
    quarantine_df = job_lake.table("quarantine.transport_calls")
    assert (
        job_lake.table("transport.calls").count()
        == result_df.where("size(failed_columns) = 0").count()
    )
    assert (
        quarantine_df.count() == result_df.where("size(failed_columns) > 0").count() > 0
    )
    assert all(
        row[column] is not None
        for row in quarantine_df.collect()
        for column in row.failed_columns
    )


def test_expired_staging_files_are_listed_for_deletion(spark, job_lake, sample_dir):
    expired_df = registry.staging_leftover_cleanup(spark, sample_dir).where(
        "action = 'delete'"
    )
    file_counts_df = (
        job_lake.table("maintenance.expired_staging").groupBy("staging_table").count()
    )
    assert (
        collect_sorted_rows(file_counts_df)
        == collect_sorted_rows(expired_df, "staging_table", "n_files")
        != []
    )


@pytest.mark.parametrize("columns", [["a b"], ["_a"], ["a__b"], [""], ["a", "A"]])
def test_rejects_invalid_declared_column_names(columns):
    with pytest.raises(ValueError):
        validate_column_names(columns)


def test_incremental_merge_applies_each_file_exactly_once(spark, lake, monkeypatch):
    files = [
        ["id,cost", "1,10", "2,20", ",5"],
        ["id,cost", "1,-1"],
        ["COST;Id", "11;1", "12;1"],
        ["id,cost", "3"],
    ]
    rules_df = make_df(
        spark,
        [(1, "shop.items", "cost", "between", 0.0, None, None)],
        SCHEMAS["column_rules"],
    )

    def merge_files(n_files):
        store = make_store(
            spark,
            {f"shop/d{n}/items.csv": lines for n, lines in enumerate(files[:n_files])},
        )
        merged_df = feed_merge.merge_feed(
            lake,
            store,
            "shop.items",
            {"id": "bigint", "cost": "bigint"},
            "id",
            rules_df,
        )
        return collect_sorted_rows(merged_df, "id", "cost", "n_versions")

    assert merge_files(2) == [(1, 10, 1), (2, 20, 1)]
    fail_once(monkeypatch, feed_merge, "upsert")
    with pytest.raises(InterruptedError):
        merge_files(4)
    assert merge_files(4) == merge_files(4) == [(1, 12, 3), (2, 20, 1)]
    assert collect_sorted_rows(lake.table("shop.items_held_files")) == [
        (2, "failed_validation"),
        (4, "unsound"),
    ]
    assert collect_sorted_rows(
        lake.table("shop.items_keyless_rows"), "cost", "reason"
    ) == [(5, "no_key")]


def test_cli_loads_landed_files_into_queryable_tables(spark, tmp_path, capsys):
    landed_file = tmp_path / "store/ingest/Harbour/jan/ships.csv"
    landed_file.parent.mkdir(parents=True)
    landed_file.write_text("Ship name,tons\nAda,120\nBea,80\n")
    lake_args, store_args, queue_args = (
        [f"--{name}", str(tmp_path / name)] for name in ("lake", "store", "queue")
    )

    def run_cli(*args, exit_code=0):
        assert cli.main([*args, *lake_args]) == exit_code
        return capsys.readouterr().out

    assert "Sent 1 " in run_cli("sweep", *store_args, *queue_args)
    run_cli("register", *queue_args)
    assert "Sent 0 " in run_cli("sweep", *store_args, *queue_args)
    assert "loaded" in run_cli("ingest", *store_args, *queue_args, "--version", "v1")
    assert "200" in run_cli(
        "recover", "--sql", "SELECT sum(tons) FROM harbour.ships_v1"
    )
    load_args = ["load", "Harbour/jan/ships.csv", *store_args]
    assert "loaded ingest.fleet_" in run_cli(
        *load_args, "--dataset", "fleet", "--delete-source"
    )
    assert "missing" in run_cli(*load_args, exit_code=1)
    assert landed_file.exists()


def test_cli_ingests_raw_messages_and_publishes_in_configured_format(spark, tmp_path):
    put_file(tmp_path, "store/ingest/Pier/jan/cranes.csv", "name,reach\nOtto,40\n")
    put_file(
        tmp_path,
        "raw/1.json",
        make_upload_body("ingest", "Pier/jan/cranes.csv", "etag"),
    )
    lake_args, store_args, queue_args = (
        [f"--{name}", str(tmp_path / name)] for name in ("lake", "store", "queue")
    )
    for command in (
        ["intake", *queue_args, "--lines", str(tmp_path / "raw")],
        ["ingest", *store_args, *queue_args, "--format", "orc", "--batch-size", "5"],
        ["backfill", *store_args, "--catalog", "spark_catalog", "--format", "orc"],
        [
            "mount",
            "raw.cranes",
            str(tmp_path / "store/ingest/Pier/jan"),
            "name",
            "reach",
        ],
    ):
        assert cli.main([*command, *lake_args]) == 0
    for table in ("pier.cranes_20", "pier.cranes"):
        assert collect_sorted_rows(spark.table(table), "name", "reach") == [
            ("Otto", 40)
        ]
    assert collect_sorted_rows(spark.table("raw.cranes")) == [("Otto", "40")]
    assert not list((tmp_path / "lake/pier").rglob("*.parquet"))


def test_job_command_publishes_report(spark, tmp_path, sample_dir):
    assert (
        cli.main(
            ["job", "register_audit", "--data-dir", sample_dir, "--lake", str(tmp_path)]
        )
        == 0
    )
    published_tables = collect_sorted_rows(
        Lake(spark, str(tmp_path)).receipts(), "name"
    )
    assert published_tables == [("registry.compacted",), ("reports.register_audit",)]
    assert spark.conf.get(settings.LAKE_ROOT_CONF, None) is None
