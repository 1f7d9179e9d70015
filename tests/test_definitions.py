"""Test that every job with an exact result matches its reference SQL definition."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from claimloom.definitions import definition_files
from claimloom.jobs import JOBS
from tests.support import CLUSTER_LIKE_SETTINGS, assert_matches_definition, explain_plan

EXACT_JOBS = [name for name in JOBS if name in definition_files()]


@pytest.fixture(
    scope="module", params=["awkward_source", "small_source", "empty_source"]
)
def comparisons(request, spark):
    """Yield a comparison future per selected job for one source. They run concurrently because each mostly waits."""
    source = request.getfixturevalue(request.param)
    session = spark.newSession()
    if request.param == "awkward_source":
        for key, value in CLUSTER_LIKE_SETTINGS.items():
            session.conf.set(key, value)

    def check_job(name: str) -> None:
        result = JOBS[name](session, source)
        plan = explain_plan(result)
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
        assert_matches_definition(result, source, name)

    cases = [
        test.callspec.params
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    job_names = [case["name"] for case in cases if case["comparisons"] == request.param]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(check_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_sql_definition_without_cross_joins(comparisons, name):
    comparisons[name].result()
