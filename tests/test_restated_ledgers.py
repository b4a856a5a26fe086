"""Ledger corrections of both kinds, against the same requests applied singly."""

from __future__ import annotations

import json
import re
from datetime import datetime
from decimal import Decimal

from cashcycle.functions.checkpoints import materialize
from cashcycle.operators.ledger import ledger_balance
from cashcycle.plans.restated import restate_ledgers
from cashcycle.sources import tables as S

from tests.conftest import data_dir

NOW = datetime(2026, 5, 1)


def test_no_corrections_no_ledgers(spark):
    root = data_dir("sf0.001")
    t = {name: S.read_table(spark, root, name) for name in ("dealer_orders", "payments")}
    found = restate_ledgers(t, S.read_table(spark, root, "change_requests").limit(0), NOW)
    assert found.outcome.count() == found.rejected.count() == 0


def test_odd_rows_keep_their_lines(spark):
    """Orders without a dealer have no ledger; an order that is stored twice has a line for each pair of its rows."""
    root = data_dir("sf0.001")
    schemas = {name: S.read_table(spark, root, name).schema for name in ("dealer_orders", "payments", "change_requests")}

    def rows(name, *given):
        return spark.createDataFrame([tuple(row.get(c) for c in schemas[name].names) for row in given], schemas[name])

    def order(i, dealer, amount):
        return dict(id=i, dealer_id=dealer, order_date=datetime(2026, 1, i), amount=Decimal(amount), outstanding=Decimal(amount), paid_amount=Decimal(0),
                    qty=1, rate=Decimal(amount), payment_type="CREDIT", status="PENDING", product_id=1)

    t = {"dealer_orders": rows("dealer_orders", order(1, 7, 10), order(2, 7, 20), order(2, 7, 30), order(3, None, 40), order(4, 8, 50)),
         "payments": rows("payments", dict(id=5, order_id=None, amount=Decimal(5), date=NOW), dict(id=6, order_id=1, amount=Decimal(6), date=NOW))}
    # Requests made up for the test.
    asked = [("ledger.order.update", 1, {"qty": 2, "rate": 10}), ("ledger.order.update", 3, {"qty": 2, "rate": 10})]
    log = rows("change_requests", *(dict(request_id=f"r{k}", seq=k, kind=kind, target_id=i, payload=json.dumps(body), received_at=NOW, client="web")
                                    for k, (kind, i, body) in enumerate(asked)))
    found = restate_ledgers(t, log, NOW).outcome.collect()
    assert sorted((r.type, r.ref_id, int(r.balance), int(r.outstanding), r.corrected) for r in found) == [
        ("ORDER", 1, 20, 14, True), ("ORDER", 2, 40, 20, False), ("ORDER", 2, 40, 30, False),
        ("ORDER", 2, 70, 20, False), ("ORDER", 2, 70, 30, False), ("PAYMENT", 6, 64, 14, False)]


def test_ledgers_are_put_together_from_orders_read_once(spark):
    root = data_dir("sf0.001")
    t = {name: S.read_table(spark, root, name) for name in ("dealer_orders", "payments")}
    found = restate_ledgers(t, S.read_table(spark, root, "change_requests"), NOW)
    scans = re.findall(r"FileScan parquet \[[^\]]*", found.outcome._jdf.queryExecution().executedPlan().toString())
    assert scans and not any("dealer_id" in scan for scan in scans), scans
