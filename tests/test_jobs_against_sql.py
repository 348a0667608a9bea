"""Check that each job with a reference SQL file returns the same rows as that query."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from sparksift.cli import discover_jobs
from tests.support import assert_same_rows, run_sql

JOBS = discover_jobs()
SQL_FILES = {
    name: Path(inspect.getfile(job)).with_name(f"{name}.sql")
    for name, job in JOBS.items()
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected jobs concurrently, since a single job leaves most cores idle on small tables."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, path in SQL_FILES.items() if path.exists()]
)
def test_job_matches_reference_sql(results, data_dir, name):
    expected = run_sql(SQL_FILES[name].read_text(encoding="utf-8"), data_dir)
    assert len(expected), "two empty results would agree without showing anything"
    assert_same_rows(results[name].result(), expected)
