"""Compare the output of each job that has a reference SQL query with that query's result."""

import pytest

from stockpot.jobs import discover_jobs
from stockpot.plans import sql
from tests.support import assert_same_rows

JOBS = {name: job for name, job in discover_jobs().items() if name in sql.names()}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, tables, name):
    expected = tables.sql(name)
    assert expected
    assert_same_rows(JOBS[name](spark, tables.dir), expected)
