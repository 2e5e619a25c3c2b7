"""Tests that each deterministic job matches its SQL definition on edge-case, single-row and empty tables."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from stayline.cli import discover_jobs
from tests.support import (
    NO_COALESCE_CONF,
    assert_matches_sql_definition,
    configured,
    physical_plan,
)

JOBS = discover_jobs()
UNWANTED_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module", params=["odd_dir", "lone_dir", "empty_dir"])
def checks(request, spark) -> dict[str, Future]:
    """Check the selected jobs on one dataset and return completed futures. Jobs are small, so they run concurrently."""
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if "checks" in item.fixturenames
    }
    data_dir = request.getfixturevalue(request.param)

    def check_job(name: str) -> None:
        result_df = JOBS[name](spark, data_dir)
        assert_matches_sql_definition(result_df, name, data_dir)
        plan = physical_plan(result_df)
        assert not any(operator in plan for operator in UNWANTED_OPERATORS)

    with configured(
        spark, NO_COALESCE_CONF if request.param == "odd_dir" else {}
    ), ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check_job, name) for name in sorted(selected_jobs)}


def test_detects_mismatch_with_sql_definition(spark, small_dir):
    with pytest.raises(AssertionError):
        assert_matches_sql_definition(
            JOBS["metric_bundle"](spark, small_dir, threshold=0.4),
            "metric_bundle",
            small_dir,
        )
