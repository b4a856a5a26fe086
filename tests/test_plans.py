"""Plan properties that matter at scale: pushdown, pruning, no Python in report plans,
no single-partition window over fact rows."""

from __future__ import annotations

import re

import pytest

from cashcycle.functions.period import Period
from cashcycle.plans import jobs
from tests.conftest import data_dir

REPORTS = [
    "recovery_aging", "incentive_sheet", "dashboard_kpis", "ledger_balance", "ledger_statement", "pending_orders",
    "order_register", "top_products", "top_rep_incentives", "advance_balances", "statement_lines",
    "numbered_order_register", "dealer_position",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_report_plans_stay_in_the_jvm(spark, name):
    plan = _plan(getattr(jobs, f"{name}_job")(spark, data_dir("sf0.01")))
    assert "EvalPython" not in plan and "MapInPandas" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name", ["ledger_balance", "statement_lines", "numbered_order_register"])
def test_windows_over_facts_are_partitioned(spark, name):
    plan = _plan(getattr(jobs, f"{name}_job")(spark, data_dir("sf0.01")))
    windows = re.findall(r"Window \[[^\n]*", plan)
    assert windows
    for w in windows:
        # every window over entries or orders is partitioned; the only unpartitioned one runs over the
        # per-range size table of the row numbering, which has one row per partition
        partition_keys = w.split("], [")[1].split("]")[0]
        assert partition_keys.strip() or "_range" in w, w


def test_period_filters_reach_the_scan(spark):
    df = jobs.orders_in_period_job(spark, data_dir("sf0.01"), Period(month=3, year=2026))
    plan = _plan(df)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(order_date", plan)
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(order_date", plan)


def test_scans_read_only_needed_columns(spark):
    plan = _plan(jobs.recovery_aging_job(spark, data_dir("sf0.01")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert "struct<order_date:timestamp_ntz,dealer_id:bigint,outstanding:decimal(10,2)" in "".join(
        f"struct<{s}" for s in schemas
    )


def test_payments_take_only_ids_from_their_orders(spark):
    """Both uses of the entries, the lines and the day totals, then share one shuffle of the orders."""
    plan = _plan(jobs.statement_lines_job(spark, data_dir("sf0.01")))
    assert plan.count("ReadSchema: struct<id:bigint,dealer_id:bigint,product_id:bigint,employee_id:bigint>") == 2
