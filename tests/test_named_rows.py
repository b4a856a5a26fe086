"""Settling named orders and listing adjustments of named advances: the same rows as of the whole tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cashcycle.plans import jobs
from cashcycle.sources import tables as S

from tests.conftest import data_dir


@pytest.mark.parametrize("job", [jobs.settle_payments_job, jobs.settle_deliveries_job, jobs.recompute_order_state_job])
def test_named_orders(spark, scratch_dir, job):
    root, out = data_dir("sf0.001"), f"{scratch_dir}/{job.__name__}"
    ids = [r.id for r in S.read_table(spark, root, "dealer_orders").orderBy("id").limit(3).collect()]
    every, named = job(spark, root), job(spark, root, out, ids)
    assert set(named.collect()) == set(every.where(F.col("id").isin(ids)).collect()) and named.count() == 3
    version = named.inputFiles()[0].split("/settled.parquet")[0]
    orders = S.read_current(spark, version, "dealer_orders")
    assert orders.count() == S.read_table(spark, root, "dealer_orders").count()
    state = named.columns
    assert {tuple(map(str, r)) for r in orders.where(F.col("id").isin(ids)).select(state).collect()} == {tuple(map(str, r)) for r in named.collect()}


def test_adjustments_of_named_advances(spark):
    root = data_dir("sf0.001")
    every = jobs.adjustment_history_job(spark, root)
    ids = [r[0] for r in every.select("advance_payment_id").distinct().orderBy("advance_payment_id").limit(2).collect()]
    named = jobs.adjustment_history_job(spark, root, ids)
    assert set(named.collect()) == set(every.where(F.col("advance_payment_id").isin(ids)).collect()) and named.count()
