"""Tests that every job expressible in SQL matches its reference query.

Each job runs twice: on the tiny dataset with default settings, and on the edge-case dataset in a
session that forces the large-table execution strategies.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from indexwake.plans import sql
from indexwake.plans.catalog import get_all_jobs
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def markets(spark, strained, tiny_market, awkward_market):
    return {"tiny": (spark, tiny_market), "awkward": (strained, awkward_market)}


@pytest.fixture(scope="module")
def results(request, markets):
    """Run the selected jobs concurrently, since scheduling overhead dominates at this size."""

    def run_job(job, market):
        return get_all_jobs()[job](*markets[market]).toArrow()

    tests = [item for item in request.session.items if item.module is request.module]
    cases = [
        (test.callspec.params["job"], test.callspec.params["market"]) for test in tests
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("market", ["tiny", "awkward"])
@pytest.mark.parametrize("job", sql.list_sql_jobs())
def test_job_matches_reference_sql(job, market, markets, results):
    _, data_dir = markets[market]
    expected = run_sql(sql.get_job_sql(job), data_dir)
    assert expected.num_rows
    assert_same_rows(results[job, market].result(), expected)
