"""Physical-plan checks: no Python evaluation, no Cartesian products over
line tables, pruned scans, and partial aggregation before shuffles."""

from __future__ import annotations

import pytest

from cellarmetrics.operators import reports
from cellarmetrics.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def summary_plan(spark, sf001):
    return _plan(jobs.build_summary(spark, sf001))


def test_summary_runs_on_the_jvm(summary_plan):
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in summary_plan


def test_summary_scans_are_pruned(summary_plan):
    scans = [line for line in summary_plan.splitlines() if "FileScan parquet" in line]
    assert scans
    for line in scans:
        assert "Store" not in line and "PODate" not in line and "SalesDate" not in line


def test_aggregations_combine_before_shuffle(summary_plan):
    assert "partial_sum" in summary_plan


def test_reports_use_take_ordered_for_top_k(spark, sf001):
    plan = _plan(reports.top_brands_by_sales(reports.profitable_rows(jobs.build_summary(spark, sf001))))
    assert "TakeOrderedAndProject" in plan
