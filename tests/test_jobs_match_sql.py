"""Tests that every job with reference SQL matches it on sample, edge-case and empty input."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from choicespark.cli import discover_jobs
from tests.support import assert_tables_equal, run_sql

JOBS = discover_jobs()


def get_reference_sql(job_name):
    module_name = f"{JOBS[job_name].__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job_name.upper(), None
    )


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since single-threaded query planning dominates jobs this small."""

    def assert_job_matches_sql(job_name, data_dir):
        assert_tables_equal(
            JOBS[job_name](spark, data_dir),
            run_sql(data_dir, get_reference_sql(job_name)),
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            assert_job_matches_sql,
            case["name"],
            request.getfixturevalue(case["tables"]),
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
