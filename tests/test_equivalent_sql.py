"""Test that each job with an equivalent DuckDB query returns exactly that query's rows.

The same runs check the query plans of the final results and all intermediate writes.
"""

import re
from functools import partial

import pytest

from kickabout.jobs import batch_jobs
from kickabout.plans import get_equivalent_sql
from kickabout.session import run_concurrently
from tests.support.plans import plan_of, written_plans
from tests.support.tables import assert_matches_sql

JOBS_WITH_SQL = {
    name: job for name, job in batch_jobs().items() if get_equivalent_sql(job)
}

# Jobs allowed to use MapInArrow because they run an order-dependent scan in Python.
ORDERED_IN_PYTHON = {
    "admit_without_conflict",
    "booking_intake",
    "friend_components",
    "friend_distance",
    "linked_accounts",
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(
    spark, name, small_folder, odd_folder, empty_folder
):
    job = JOBS_WITH_SQL[name]
    folders = (small_folder, odd_folder, empty_folder)
    with written_plans() as plans:
        runs = (partial(assert_matches_sql, spark, job, folder) for folder in folders)
        results = run_concurrently(spark, *runs)
    plan_text = "".join([*plans, *map(plan_of, results)])
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan_text)
    assert name in ORDERED_IN_PYTHON or "MapInArrow" not in plan_text
