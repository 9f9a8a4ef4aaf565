"""Compare job outputs with their reference SQL queries, where one exists."""

import pytest

from coverhouse.cli import discover_jobs
from coverhouse.plain_sql import has_statement
from tests.compare import assert_matches_sql

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if has_statement(name)
}
READ_ONLY_JOBS = [
    name for name, job in JOBS_WITH_SQL.items() if ".jobs." not in job.__module__
]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, awkward, name):
    assert_matches_sql(JOBS_WITH_SQL[name](spark, awkward), name, awkward)


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_matches_sql_on_delivered_tables(spark, delivered, name):
    assert_matches_sql(JOBS_WITH_SQL[name](spark, delivered), name, delivered)
