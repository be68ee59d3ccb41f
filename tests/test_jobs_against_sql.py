"""Check that each job with an exact result matches its DuckDB reference SQL on typical and edge-case input."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from quayside.cli import JOBS
from tests.support.compare import assert_same_rows, run_sql

SQL = {
    name: sql
    for name, job in JOBS.items()
    if (
        sql := getattr(
            importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module")
def results(request, spark, strained_spark, sample_dir, odd_dir):
    """Run the selected jobs concurrently, since each spends most of its time waiting on small input."""
    inputs = {"typical": (spark, sample_dir), "odd": (strained_spark, odd_dir)}

    def run_case(name, data):
        session, data_dir = inputs[data]
        return JOBS[name](session, data_dir).toArrow(), run_sql(SQL[name], data_dir)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["data"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["typical", "odd"])
@pytest.mark.parametrize("name", SQL)
def test_job_matches_reference_sql(results, name, data):
    actual, expected = results[name, data].result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
