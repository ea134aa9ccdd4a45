"""Check that every report and job with a reference SQL query returns the same result as that query."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from hoistway.catalog import JOBS
from tests.comparing import assert_results_equal, run_sql


def _get_reference_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), job_name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


JOBS_WITH_SQL = [name for name in JOBS if _get_reference_sql(name)]


@pytest.fixture(scope="module")
def folders(awkward_fleet, sample_fleet):
    return {"awkward": awkward_fleet.folder, "sample": sample_fleet}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected tests' Spark results. Small jobs are mostly idle, so they run concurrently."""

    def run_job(name, fleet):
        return JOBS[name](spark, folders[fleet]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["fleet"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("fleet", ["awkward", "sample"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_result_matches_reference_sql(results, folders, name, fleet):
    expected = run_sql(folders[fleet], _get_reference_sql(name))
    assert expected.num_rows > 0
    assert_results_equal(results.pop((name, fleet)).result(), expected)
