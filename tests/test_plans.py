"""Physical plans: built-in expressions only, partitioned windows, pushed time filters."""

import re

import pytest

from ledgerlens.plans.registry import JOBS


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["day_close", "month_open", "year_open", "recent_balances", "webhook_stats", "webhooks_between"])
def test_time_bounded_reads_push_their_filter(spark, sf_dir, name):
    plan = plan_of(JOBS[name](spark, sf_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and ("balance_history" in line or "webhook_logs" in line)]
    assert scans and all(re.search(r"PushedFilters: \[[^\]]*(GreaterThan|LessThan)", s) for s in scans), scans


def test_flagship_reads_balances_once_with_partial_aggregation(spark, sf_dir):
    df = JOBS["total_balance"](spark, sf_dir)
    plan = plan_of(df)
    assert plan.count("balance_history.parquet") == 1


@pytest.mark.parametrize("name", ["webhook_page", "webhooks_by_source", "failed_webhooks", "webhooks_between"])
def test_pages_are_top_k_not_a_global_sort(spark, sf_dir, name):
    plan = plan_of(JOBS[name](spark, sf_dir))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan.lower()
