"""Refused adjustments and proposed ones, on rows made up for the tests and on whole tables."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from cashcycle.operators import advances, credit
from cashcycle.plans import jobs
from cashcycle.sources import tables as S
from tests.conftest import data_dir

DAY = datetime(2026, 4, 1)
NOW = datetime(2026, 5, 1)


def rows(spark, name, *given):
    """A table of the declared layout; columns that a row leaves out are NULL."""
    schema = S.read_table(spark, data_dir("sf0.001"), name).schema
    return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in given], schema)


def test_a_refused_adjustment_lists_what_stood_before_it(spark):
    t = {
        "advance_payments": rows(spark, "advance_payments", dict(id=1, dealer_id=7, amount=Decimal(500)), dict(id=2, dealer_id=7, amount=Decimal(10))),
        "advance_payment_adjustments": rows(
            spark, "advance_payment_adjustments",
            dict(id=40, advance_payment_id=1, order_id=5, adjusted_amount=Decimal(100), adjustment_date=DAY)),
        "dealer_orders": rows(spark, "dealer_orders", dict(id=5, dealer_id=7), dict(id=6, dealer_id=8)),
        "payments": rows(spark, "payments"),
        "dealers": rows(spark, "dealers", dict(id=7, dealer_name="Seven")),
    }

    def ask(seq, advance, order, amount):
        body = json.dumps({"order_id": order, "adjusted_amount": amount})
        return dict(request_id=f"r{seq}", seq=seq, kind="advance.adjust", target_id=advance, payload=body, received_at=NOW, client="web")

    log = rows(spark, "change_requests", ask(1, 1, 6, 300), ask(2, 1, 5, 200), ask(3, 1, 5, 50), ask(4, 1, 99, 9000), ask(5, 2, 5, 11))
    got = {(r.request_id, r.adjustment_id): (r.requested, r.available, r.adjusted_amount, r.dealer_name)
           for r in advances.refused_adjustments(t, log, NOW).collect()}
    assert got == {
        ("r2", 40): (200, 100, 100, "Seven"),
        ("r2", 41): (200, 100, 300, None),
        ("r5", None): (11, 10, None, None),
    }


def test_refused_adjustments_add_up(spark):
    root = data_dir("sf0.01")
    found = jobs.refused_adjustments_job(spark, root)
    sums = found.groupBy("request_id", "advance_payment_id", "requested", "available").agg(
        F.coalesce(F.sum("adjusted_amount"), F.lit(0)).alias("used"))
    limits = S.read_table(spark, root, "advance_payments").select(F.col("id").alias("advance_payment_id"), "amount")
    checked = sums.join(limits, "advance_payment_id").select((F.col("amount") - F.col("used") == F.col("available")).alias("adds_up"), (F.col("requested") > F.col("available")).alias("short")).collect()
    assert checked and all(r.adds_up and r.short for r in checked)


def test_oldest_advances_fill_oldest_orders(spark):
    t = {
        "advance_payments": rows(
            spark, "advance_payments", dict(id=1, dealer_id=7, amount=Decimal(500), payment_date=DAY),
            dict(id=2, dealer_id=7, amount=Decimal(300), payment_date=DAY), dict(id=3, dealer_id=9, amount=Decimal(5), payment_date=DAY)),
        "advance_payment_adjustments": rows(spark, "advance_payment_adjustments"),
        "dealer_orders": rows(
            spark, "dealer_orders", dict(id=5, dealer_id=7, outstanding=Decimal(600), order_date=DAY),
            dict(id=6, dealer_id=7, outstanding=Decimal(400), order_date=DAY)),
    }
    assert sorted(map(tuple, credit.allocate_advances(t).drop("dealer_id").collect())) == [(1, 5, 500), (2, 5, 100), (2, 6, 200)]


def _limited(spark):
    """Orders and payments of one instant, orders without a dealer or a readable type, and an order that is stored twice."""
    def order(i, dealer, amount, kind="CREDIT", **more):
        return dict(id=i, dealer_id=dealer, order_date=DAY, amount=Decimal(amount), paid_amount=Decimal(0), payment_type=kind) | more

    return {
        "dealers": rows(spark, "dealers", dict(id=7, credit_limit=Decimal(100)), dict(id=8, credit_limit=Decimal(0)), dict(id=9)),
        "dealer_orders": rows(
            spark, "dealer_orders", order(1, 7, 100), order(2, 7, 10, " credit "), order(3, 7, 5, None), order(4, None, 900), order(5, 8, 900),
            order(6, 9, 900), order(7, 7, 1, order_date=datetime(2026, 4, 2), paid_amount=Decimal(1)),
            order(8, 7, 50, order_date=datetime(2026, 4, 3)), order(8, 7, 50, order_date=datetime(2026, 4, 3)), order(9, 7, 1, "CASH", order_date=datetime(2026, 4, 4))),
        "payments": rows(
            spark, "payments", dict(id=1, order_id=1, amount=Decimal(20), date=DAY), dict(id=2, order_id=1, amount=Decimal(20), date=DAY),
            dict(id=3, order_id=1, amount=Decimal(60)), dict(id=4, amount=Decimal(60), date=DAY), dict(id=5, order_id=4, amount=Decimal(60), date=DAY)),
    }


def test_breaches_of_odd_rows(spark):
    found = credit.credit_limit_breaches(_limited(spark)).collect()
    assert sorted((r.order_id, r.dealer_id, r.exposure, r.excess) for r in found) == [(2, 7, 110, 10), (8, 7, 125, 25), (8, 7, 175, 75)]


def test_a_payment_finds_its_dealer_once(spark):
    """The running sums and their day totals read the same columns of payments and of their orders."""
    plan = jobs.credit_limit_breaches_job(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ReadSchema: struct<order_id:bigint,amount:decimal(10,2),date:timestamp_ntz>") == 2
