"""Plans of every job: no Cartesian product or nested-loop join, no row-at-a-time
Python, and filters pushed to the Parquet scan where a job filters a table."""

from __future__ import annotations

import os

import pytest

from readflow.jobs import chunks, ledger, metadata, replies, reports, timeline

MODULES = [chunks, ledger, metadata, replies, reports, timeline]
JOBS = [(m, n) for m in MODULES for n in dir(m)
        if callable(getattr(m, n)) and getattr(getattr(m, n), "__module__", "") == m.__name__
        and not n.startswith("_") and n.upper() + "_SQL" in dir(m)]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_plan_has_no_slow_operators(spark, small, module, name):
    plan = physical_plan(getattr(module, name)(spark, small))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans a {op}"


def test_reply_filters_reach_the_scan(spark, small):
    plan = physical_plan(replies.classify_launches(spark, small))
    assert "PushedFilters: [IsNotNull(kind), EqualTo(kind,launch)]" in plan


def test_scans_read_only_needed_columns(spark, small):
    plan = physical_plan(ledger.ledger_samples(spark, small))
    assert "logged_at" not in plan.split("ReadSchema")[1].split("\n")[0]
