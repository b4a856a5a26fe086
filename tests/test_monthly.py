"""The monthly figures equal each report run for one month alone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cashcycle.functions.period import Period
from cashcycle.plans import jobs
from tests.conftest import data_dir

TOPS = {"top_products": "sales", "top_reps": "sales", "top_overdue_dealers": "total_due", "top_rep_incentives": "total_incentive",
        "top_zone_incentives": "total_incentive"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_months_equal_reports_of_one_month(spark, scale):
    root = data_dir(scale)
    period = Period(year=2025, month=3)
    got = {}
    for r in jobs.monthly_reports_job(spark, root).where("year = 2025 AND month = 3").collect():
        assert (r.report, r.name) not in got
        got[r.report, r.name] = r.value

    def report(name):
        return getattr(jobs, f"{name}_job")(spark, root, period=period)

    want = {(name, column): value for name in ("dashboard_kpis", "pending_totals") for column, value in report(name).first().asDict().items()}
    for name, columns in {"recovery_aging": ["0_30", "31_60", "61_90", "90_plus", "total"], "incentive_sheet": ["total_orders", "total_sales", "incentive"]}.items():
        sums = report(name).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns]).first().asDict()
        want |= {(name, column): value for column, value in sums.items()}
    for name, value in TOPS.items():
        want |= {(name, row[1]): row[value] for row in report(name).collect()}
    for name in ("payment_register", "dispatch_register", "delivery_register"):
        want[name, "rows"] = report(name).count()
    assert got == want
