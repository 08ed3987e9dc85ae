"""Tests that every job with a reference SQL query returns exactly that query's result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from provender.queries import JOBS
from tests.support import STATEMENTS, assert_matches_sql

SQL_JOB_NAMES = sorted(name for name in JOBS if name in STATEMENTS)
DATA_DIR_FIXTURES = ["typical_dir", "untidy_dir", "empty_dir"]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since one small job leaves most cores idle."""

    def compare(name, data_dir):
        assert_matches_sql(
            JOBS[name](spark, data_dir), data_dir, STATEMENTS.select(name)
        )

    selected = (
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    )
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["folder"]): pool.submit(
                compare, case["name"], request.getfixturevalue(case["folder"])
            )
            for case in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
@pytest.mark.parametrize("name", SQL_JOB_NAMES)
def test_job_matches_reference_sql(comparisons, name, folder):
    comparisons[name, folder].result()
