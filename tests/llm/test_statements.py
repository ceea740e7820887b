import pytest

from indexwake.llm import jobs, statements
from tests.comparison import assert_same_rows, run_sql

SQL_BY_JOB = {
    jobs.common_line_removal: statements.COMMON_LINE_REMOVAL_SQL,
    jobs.host_quality_verdicts: statements.HOST_QUALITY_CHECK_SQL,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(strained, tiny_market, job):
    assert_same_rows(
        job(strained, tiny_market).toArrow(), run_sql(SQL_BY_JOB[job], tiny_market)
    )
