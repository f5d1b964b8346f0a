"""Test that every job with an exact result matches its reference SQL run in DuckDB."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from tilth.catalog import JOBS


def _get_reference_sql(job_name: str) -> str | None:
    package = JOBS[job_name].__module__.rpartition(".")[0]
    return getattr(importlib.import_module(f"{package}.sql"), job_name.upper(), None)


JOBS_WITH_SQL = [name for name in JOBS if _get_reference_sql(name)]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Yield futures for the selected comparisons, run concurrently in separate Spark sessions."""

    def compare(name, data_dir):
        assert_matches_sql(
            JOBS[name](spark.newSession(), data_dir), _get_reference_sql(name), data_dir
        )

    selected = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, tables): pool.submit(compare, name, request.getfixturevalue(tables))
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_job_matches_reference_sql(comparisons, tables, name):
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_estimation_job_returns_no_rows_for_empty_input(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
