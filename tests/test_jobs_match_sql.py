"""Tests that compare each job's output with its reference SQL. Values must match exactly, including doubles."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from hourloom.plans import sql
from hourloom.plans.catalog import JOBS
from tests.support import diff_results, sample_data_path, run_duckdb_query


@pytest.fixture(scope="module")
def folder_of(dirty_landing, empty_landing):
    landing_dirs = {"dirty": dirty_landing, "empty": empty_landing}
    return lambda data: landing_dirs.get(data) or sample_data_path("sf0.01")


@pytest.fixture(scope="module")
def results(request, spark, folder_of):
    """Yield futures for the selected jobs, run concurrently because each mostly waits on small stages."""

    def run_job(job, data):
        return JOBS[job](spark, folder_of(data)).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {(case["job"], case["data"]): pool.submit(run_job, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "dirty", "empty"])
@pytest.mark.parametrize("job", sql.names())
def test_job_matches_reference_sql(results, folder_of, job, data):
    expected = run_duckdb_query(sql.build_query(job), folder_of(data))
    assert diff_results(results[job, data].result(), expected) == ""
    assert expected.num_rows or data != "sample"
