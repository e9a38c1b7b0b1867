"""Check that every job expressible in SQL matches its reference query on skewed and malformed feeds."""

import importlib
import importlib.util

import pytest

from tests.support import assert_matches_sql
from tillhouse.cli import find_jobs


def jobs_with_sql() -> list:
    """Return a test case for each job whose sibling ``sql`` module defines a constant named after it."""
    cases = []
    for name, job in find_jobs().items():
        module = f"{job.__module__.rpartition('.')[0]}.sql"
        statement = importlib.util.find_spec(module) and getattr(
            importlib.import_module(module), name.upper(), None
        )
        if statement:
            cases.append(pytest.param(job, statement, id=name))
    return cases


@pytest.mark.parametrize(("job", "statement"), jobs_with_sql())
def test_job_matches_reference_sql(spark, rough_dir, job, statement):
    assert_matches_sql(job(spark, rough_dir), statement, rough_dir)
