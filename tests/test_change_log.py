"""Applying the whole intake log: as if every request came alone, one after another."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import functions as F

from cashcycle.functions.checkpoints import materialize
from cashcycle.plans import change_log
from cashcycle.plans.change_log import apply_change_log, apply_in_turn
from cashcycle.sources import changes as C
from cashcycle.sources import schemas
from cashcycle.sources import tables as S
from tests.conftest import data_dir

NOW = datetime(2026, 5, 1)


def small_books(spark):
    """Ten orders with all that belongs to them, and an advance with adjustments."""
    t = S.load_tables(spark, data_dir("sf0.001"))
    busy = [t[name].select("order_id") for name in ("dispatch", "delivery_proof", "payments", "advance_payment_adjustments")]
    ids = [r[0] for r in busy[0].intersect(busy[1]).intersect(busy[2]).intersect(busy[3]).orderBy("order_id").limit(10).collect()]
    t["dealer_orders"] = t["dealer_orders"].where(F.col("id").isin(ids))
    for name in ("dispatch", "delivery_proof", "payments", "advance_payment_adjustments"):
        t[name] = t[name].where(F.col("order_id").isin(ids))
    return {name: materialize(df.coalesce(1)) for name, df in t.items()}


def made_up_log(t):
    """Requests made up for the test, so that most depend on earlier ones of other kinds."""
    first = lambda name, by="id": t[name].orderBy(by).first()
    top = {name: t[name].agg(F.max("id")).first()[0] for name in t}
    sent, day = first("dispatch"), "2026-04-02"
    order, carrier = sent.order_id, {"transport_name": "Made-up Carrier", "dispatch_date": day}
    used = first("advance_payment_adjustments")
    other = t["dealer_orders"].where(F.col("id") != order).orderBy("id").first()
    booking = {"dealer": "NEW-1", "product_id": 3, "qty": 40, "rate": "10.50", "payment_type": "CREDIT"}
    new, paid = top["dealer_orders"] + 1, top["payments"] + 1
    return [
        ("dispatch.delete", sent.id, {}),
        ("dispatch.create", None, carrier | {"order_id": order, "dispatch_qty": sent.dispatch_qty}),
        ("order.create", None, booking),  # its dealer comes later
        ("dealer.create", None, {"dealer_name": "Made-up Dealer", "phone": "1", "address": "x", "dealer_code": "new-1"}),
        ("order.create", None, booking),
        ("payment.create", None, {"order_id": new, "amount": 20}),  # no proof yet
        ("dispatch.create", None, carrier | {"order_id": new, "dispatch_qty": 30}),
        ("dispatch.update", top["dispatch"] + 2, carrier | {"dispatch_qty": 35, "lr_no": "7"}),
        ("dispatch.create", None, carrier | {"order_id": new, "dispatch_qty": 6}),
        ("delivery.create", None, {"order_id": new, "delivered_qty": "35", "proof_link": "x"}),
        ("payment.create", None, {"order_id": new, "amount": "20.255", "date": day}),
        ("advance.create", None, {"dealer_id": top["dealers"] + 1, "amount": 100}),
        ("advance.adjust", top["advance_payments"] + 1, {"order_id": new, "payment_id": paid, "adjusted_amount": 60}),
        ("advance.adjust", top["advance_payments"] + 1, {"order_id": order, "adjusted_amount": 60}),
        ("payment.update", paid, {"amount": 300, "date": day, "mode": "UPI"}),
        ("payment.delete", paid, {}),
        ("ledger.order.update", other.id, {"qty": 5, "rate": 7, "notes": "made up"}),
        ("delivery.update", first("delivery_proof").id, {"order_id": other.id, "delivered_qty": 2}),
        ("order.update", other.id, {"dealer_id": top["dealers"] + 1, "product_id": 2, "qty": 9, "rate": 2, "order_date": day}),
        ("advance.delete", used.advance_payment_id, {}),
        ("dealer.delete", top["dealers"] + 1, {}),  # still used
        ("order.delete", new, {}),
        ("order.delete", used.order_id, {}),
        ("dispatch.create", None, carrier | {"order_id": used.order_id, "dispatch_qty": 1}),
        ("advance.delete", top["advance_payments"] + 1, {}),
        ("order.delete", other.id, {}),
        ("dealer.delete", top["dealers"] + 1, {}),
        ("order.create", None, booking),
    ]


def test_only_groups_that_are_given_something_else_run_again(spark, monkeypatch):
    groups, fold = [], change_log.fold_by_key

    def counted(rows, *args):
        groups.append(rows.select("component").distinct().count())
        return fold(rows, *args)

    monkeypatch.setattr(change_log, "fold_by_key", counted)
    root = data_dir("sf0.001")
    apply_in_turn(S.load_tables(spark, root), S.read_table(spark, root, "change_requests"), NOW)
    assert len(groups) > 1 and max(groups[1:]) < groups[0] / 2


def test_whole_log(spark):
    root = data_dir("sf0.001")
    raw = S.read_table(spark, root, "change_requests")
    res = apply_change_log(S.load_tables(spark, root), raw, NOW)
    tables = res.frames()

    distinct_requests = raw.select("request_id").distinct().count()
    answered = res.outcome.agg(F.sum("requests")).first()[0] or 0
    unknown = C.quarantine(C.parse_change_requests(raw)).where(F.col("reason") == "unknown_kind").count()
    assert answered + unknown == distinct_requests

    for name in schemas.BUSINESS_TABLES:
        df = tables[name]
        assert df.count() == df.select("id").distinct().count(), name

    orders = tables["dealer_orders"].select(F.col("id").alias("_o"))
    snapshot_orders = S.read_table(spark, root, "dealer_orders").select(F.col("id").alias("_o"))
    removed = snapshot_orders.join(orders, "_o", "left_anti")
    for child in ("payments", "dispatch", "delivery_proof", "advance_payment_adjustments"):
        orphans = tables[child].join(removed, F.col("order_id") == F.col("_o"), "left_semi").count()
        assert orphans == 0, child

    assert res.rejected.where(F.col("reason").isNull()).count() == 0
