"""Tests for jobs with approximate or non-deterministic output, checked against brute-force results."""

import bisect
import json
import math
from collections import Counter, defaultdict

import pytest
import yaml
from pyspark.sql import functions as F

from quayside.operators import meanings, notifications
from quayside.operators.bloom import BloomTable
from quayside.plans import (
    consumers,
    csv_reading,
    ingestion,
    messages,
    registry,
    stewardship,
)
from quayside.plans.common_sql import FILES, MESSAGES, build_query
from quayside.plans.csv_reading_sql import DAILY_READINGS
from quayside.plans.ingestion_sql import EVENT_INGEST
from quayside.plans.registry_sql import OBJECTS_TO_REPLAY
from quayside.plans.stewardship_sql import FEED_CELLS
from quayside.sinks.register import load_prefilter, save_prefilter
from tests.support.builders import (
    make_df,
    list_parquet_files,
    make_csv_records,
    collect_sorted_rows,
)
from tests.support.compare import assert_same_rows, run_sql


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def sql_rows(data_dir, *parts):
    sql = build_query(*parts) if len(parts) > 1 else parts[0]
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_distinct_uploads_are_estimated_per_month_and_overall(spark, data_dir):
    etags = defaultdict(list)
    for dataset, received_at, etag in sql_rows(
        data_dir, MESSAGES, "SELECT dataset, received_at, etag FROM routes"
    ):
        etags[dataset, f"{received_at:%Y-%m}"].append(etag)
        etags[dataset, "all"].append(etag)
    result = messages.approx_distinct_uploads(spark, data_dir).collect()
    assert {(row.dataset, row.period): row.n_uploads for row in result} == {
        key: len(etags[key]) for key in etags
    }
    assert all(
        is_within_tolerance(row.approx_etags, len(set(etags[row.dataset, row.period])))
        for row in result
    )


def test_approx_column_cardinality_is_within_tolerance(spark, data_dir):
    query = "SELECT feed, column_name, count(value) n, count(DISTINCT value) FROM feed_cells GROUP BY ALL HAVING n > 0"
    exact = {
        tuple(key): n_distinct
        for *key, n_distinct in sql_rows(data_dir, FEED_CELLS, query)
    }
    estimated = {
        tuple(key): n
        for *key, n in stewardship.approx_column_cardinality(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    assert all(
        is_within_tolerance(n, exact[key]) and 1 <= n <= key[2]
        for key, n in estimated.items()
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    query = """SELECT feed, column_name, list(v_double ORDER BY v_double) FILTER (WHERE v_double IS NOT NULL)
                FROM feed_cells GROUP BY ALL HAVING 2 * count(v_double) > count(value)"""
    columns = {
        (feed, name): values
        for feed, name, values in sql_rows(data_dir, FEED_CELLS, query)
    }
    result = stewardship.approx_column_quantiles(spark, data_dir).collect()
    assert {(row.feed, row.column_name): row.n_numbers for row in result} == {
        key: len(columns[key]) for key in columns
    }
    for row in result:
        values, tolerance = columns[row.feed, row.column_name], row.n_numbers / 200 + 1
        for quantile, value in [(0.01, row.p01), (0.5, row.p50), (0.99, row.p99)]:
            min_rank = bisect.bisect_left(values, value) + 1
            max_rank = bisect.bisect_right(values, value)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * row.n_numbers <= max_rank + tolerance
            )


def test_prefilter_has_no_false_negatives(spark, data_dir):
    query = "SELECT etag, count(*), etag IN (SELECT etag FROM etag_register) IS TRUE FROM uploads GROUP BY etag"
    expected = sql_rows(data_dir, MESSAGES, query)
    actual = {
        (etag, n): maybe_seen
        for etag, n, maybe_seen in registry.register_prefilter(
            spark, data_dir
        ).collect()
    }
    false_positive_flags = [
        actual[etag, n] for etag, n, is_registered in expected if not is_registered
    ]
    assert len(actual) == len(expected)
    assert all(actual[etag, n] for etag, n, is_registered in expected if is_registered)
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5


def test_large_prefilter_has_bounded_size_and_false_positive_rate(spark, lake):
    def make_etags(start, end):
        return spark.range(start, end).select(
            F.md5(F.col("id").cast("string")).alias("etag")
        )

    save_prefilter(
        lake,
        BloomTable.build(make_etags(0, 400_000).union(make_etags(0, 400_000)), "etag"),
    )
    prefilter = load_prefilter(lake)
    assert (
        sum(file.stat().st_size for file in list_parquet_files(lake, "registry"))
        <= 4 * 400_000
    )
    assert (
        prefilter.probe(make_etags(0, 400_000), "etag", "maybe")
        .where("NOT maybe")
        .isEmpty()
    )
    assert (
        prefilter.probe(make_etags(400_000, 500_000), "etag", "maybe")
        .where("maybe")
        .count()
        < 1_000
    )


def test_stream_dedup_emits_one_upload_per_etag(spark, data_dir):
    uploads = set(
        sql_rows(
            data_dir, MESSAGES, "SELECT etag, message_id, full_file_path FROM uploads"
        )
    )
    deduplicated = collect_sorted_rows(consumers.stream_etag_dedup(spark, data_dir))
    assert set(deduplicated) <= uploads
    assert sorted(row[0] for row in deduplicated) == sorted({row[0] for row in uploads})


def test_scheduled_runs_archive_rows_exactly_once_in_arrival_order(spark, data_dir):
    archive_df = consumers.stream_drain_and_resume(
        spark, data_dir, max_files_per_batch=1
    )
    query = """SELECT message_id, n.received_at, full_file_path, etag
                FROM notifications n LEFT JOIN uploads USING (message_id)"""
    assert_same_rows(
        archive_df.drop("run_no").toArrow(),
        run_sql(build_query(MESSAGES, query), data_dir),
    )
    run_numbers = [row.run_no for row in archive_df.orderBy("received_at").collect()]
    assert run_numbers == sorted(run_numbers)
    assert set(run_numbers) == {1, 2, 3}


def test_replayed_messages_decode_to_source_object_metadata(spark, data_dir):
    replayed_df = registry.sweep_and_replay(spark, data_dir)
    assert_same_rows(
        replayed_df.drop("body").toArrow(), run_sql(OBJECTS_TO_REPLAY, data_dir)
    )
    decoded_df = notifications.event_log(
        replayed_df.selectExpr("object_id AS message_id", "body")
    )
    query = f"""SELECT object_id AS message_id, date_trunc('millisecond', last_modified) AS event_time,
                        bucket_name, object_key, etag, size_bytes
                 FROM store_objects SEMI JOIN ({OBJECTS_TO_REPLAY}) USING (object_id)"""
    expected = run_sql(query, data_dir)
    assert_same_rows(decoded_df.select(expected.column_names).toArrow(), expected)
    assert all(
        json.loads(row.body)["Key"] == row.full_file_path
        for row in replayed_df.collect()
    )


def test_compaction_preserves_readings_and_limits_file_count(spark, data_dir):
    daily_stats = csv_reading.folder_compaction(spark, data_dir).toArrow()
    assert_same_rows(
        daily_stats.drop_columns("n_files"), run_sql(DAILY_READINGS, data_dir)
    )
    assert all(
        1 <= day["n_files"] <= math.ceil(day["n_rows"] / 100_000)
        for day in daily_stats.to_pylist()
    )


def test_source_catalog_yaml_matches_published_schemas(spark, odd_dir):
    tables = defaultdict(lambda: defaultdict(list))
    query = f"SELECT target_table, column_name, column_type, n_rows FROM ({EVENT_INGEST}) ORDER BY 1, column_no"
    row_counts = {}
    for target_table, column_name, column_type, row_counts[target_table] in sql_rows(
        odd_dir, query
    ):
        dataset, table = target_table.split(".")
        tables[dataset][table].append({"name": column_name, "data_type": column_type})

    documents = ingestion.source_catalog_export(spark, odd_dir).collect()
    assert {row.dataset for row in documents} == set(tables)
    for row in documents:
        entries = [
            {"name": name, "columns": columns}
            for name, columns in tables[row.dataset].items()
        ]
        assert yaml.safe_load(row.document) == {
            "sources": [{"name": row.dataset, "tables": entries}]
        }
        assert row.table_names == list(tables[row.dataset])
        assert row.n_columns == sum(len(entry["columns"]) for entry in entries)
        assert row.n_rows == sum(
            row_counts[f"{row.dataset}.{name}"] for name in row.table_names
        )


def test_classifier_matches_or_beats_header_baseline_on_held_out_labels(
    spark, sample_dir
):
    query = """SELECT object_id, column_no, header, meaning, fold
                FROM column_labels JOIN file_columns USING (object_id, column_no) WHERE meaning IS NOT NULL"""
    labels = sql_rows(sample_dir, FILES, query)
    votes = defaultdict(Counter)
    for *_, header, meaning, fold in labels:
        if fold == "train":
            votes[header][meaning] += 1
    all_votes = sum(votes.values(), Counter())
    held_out = [label for label in labels if label[-1] == "test"]
    baseline_hits = sum(
        (votes[header] or all_votes).most_common(1)[0][0] == meaning
        for *_, header, meaning, _ in held_out
    )

    result = stewardship.column_meaning_classifier(spark, sample_dir).collect()
    predicted = {(row.object_id, row.column_no): row.predicted for row in result}
    assert set(predicted) == set(
        sql_rows(sample_dir, FILES, "SELECT object_id, column_no FROM file_columns")
    )
    assert all(0 <= row.confidence <= 1 for row in result)
    assert len(held_out) >= 100
    model_hits = sum(
        predicted[object_id, column_no] == meaning
        for object_id, column_no, _, meaning, _ in held_out
    )
    assert model_hits >= baseline_hits


def test_classifier_uses_values_when_headers_are_uninformative(spark):
    def make_lines(header, template):
        return [
            header,
            *(template.format(n=n + 10, flag=n % 2 == 0) for n in range(15)),
        ]

    train_lines = make_lines(
        "seen_on,is_open,remark", "2025-01-{n},{flag},remark number {n} in words"
    )
    test_lines = make_lines("F1,F2,F3", "note {n} in other words,2024-03-{n},{flag}")
    features_df = meanings.extract_column_features(
        make_csv_records(spark, train_lines, train_lines, test_lines, ["F1"])
    )
    labels = [
        (file, n, meaning)
        for file in (1, 2)
        for n, meaning in enumerate(["time", "flag", "free_text"], 1)
    ]
    labels += [(1, 1, None), (9, 9, "stray")]
    model = meanings.train(
        features_df,
        make_df(spark, labels, "object_id BIGINT, column_no INT, meaning STRING"),
    )
    predictions_df = meanings.predict(features_df, model)
    predicted = collect_sorted_rows(
        predictions_df.where("object_id = 3"), "column_no", "predicted"
    )
    assert predicted == [(1, "free_text"), (2, "time"), (3, "flag")]
    assert predictions_df.where("predicted IS NULL OR predicted = 'stray'").isEmpty()
    assert set(
        collect_sorted_rows(
            meanings.predict(features_df, model.limit(0)), "predicted", "confidence"
        )
    ) == {(None, None)}
