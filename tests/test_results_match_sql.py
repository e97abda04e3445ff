"""Check that every job with reference SQL matches it exactly on typical and edge-case data."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfline.cli import discover_jobs
from tests.sql_check import assert_matches_sql


def _find_jobs_with_sql():
    for name, job in discover_jobs().items():
        module_name = f"{job.__module__}_sql"
        if importlib.util.find_spec(module_name):
            if sql := getattr(importlib.import_module(module_name), name.upper(), None):
                yield name, (job, sql)


JOBS = dict(_find_jobs_with_sql())


@pytest.fixture(scope="module")
def comparisons(request, spark, shop_dir, awkward_dir):
    """Run the selected comparisons in a thread pool, since each leaves most cores idle."""
    data_dirs = {"shop": shop_dir, "awkward": awkward_dir}

    def compare(name, data):
        job, sql = JOBS[name]
        assert_matches_sql(job(spark, data_dirs[data]), sql, data_dirs[data])

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    pool = ThreadPoolExecutor(6)
    yield {(case["name"], case["data"]): pool.submit(compare, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["shop", "awkward"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
