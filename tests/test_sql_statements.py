"""Every job with a DuckDB reference query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tariffmill.jobs import get_all_jobs
from tests.support import assert_job_matches_sql, get_job_sql

JOBS_WITH_SQL = [job for job in get_all_jobs().values() if get_job_sql(job)]


@pytest.fixture(scope="module")
def comparisons(request, spark, dirty_dir):
    """Run the selected comparisons concurrently, since a single small job leaves cores idle."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        jobs = (item.callspec.params["job"] for item in selected_tests)
        yield {
            job: pool.submit(assert_job_matches_sql, spark, job, dirty_dir)
            for job in jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
