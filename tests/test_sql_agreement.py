"""Check that each job with a reference SQL query returns the same rows as that query."""

from __future__ import annotations

import importlib
import importlib.util
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from panelrisk.cli import jobs
from tests.helpers import assert_same_table, run_sql
from tests.settings import plans_for_large_data


def _get_reference_sql(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job.__name__.upper(), None
    )


JOBS = jobs()
REFERENCE_QUERIES = {
    name: sql for name, job in JOBS.items() if (sql := _get_reference_sql(job))
}


def _run_selected_jobs(request, test_func, spark, data_dir: str) -> dict[str, Future]:
    """Run the jobs selected for a test concurrently, since small jobs spend most of their time waiting."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_func
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
            for name in job_names
        }


@pytest.fixture(scope="module")
def sample_results(request, spark, tiny):
    return _run_selected_jobs(request, test_on_the_sample_tables, spark, tiny)


@pytest.fixture(scope="module")
def odd_results(request, spark, odd):
    with plans_for_large_data(spark):
        return _run_selected_jobs(
            request, test_on_odd_rows_with_the_plans_for_large_data, spark, odd
        )


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_on_the_sample_tables(sample_results, tiny, name):
    expected = run_sql(REFERENCE_QUERIES[name], tiny)
    assert len(expected) > 0
    assert_same_table(sample_results[name].result(), expected)


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_on_odd_rows_with_the_plans_for_large_data(odd_results, odd, name):
    expected = run_sql(REFERENCE_QUERIES[name], odd)
    assert len(expected) > 0
    assert_same_table(odd_results[name].result(), expected)
