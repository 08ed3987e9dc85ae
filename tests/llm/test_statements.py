"""Test that jobs with a reference SQL statement return the same result as that statement."""

import pytest

from provender.llm import queries, statements
from tests.support import assert_matches_sql


@pytest.mark.parametrize("name", ["exact_copies", "embedding_neighbours"])
def test_job_matches_reference_sql(spark, typical_dir, name):
    result = getattr(queries, name)(spark, typical_dir)
    assert_matches_sql(result, typical_dir, getattr(statements, name.upper()))
