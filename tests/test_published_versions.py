"""Versions that hold only what a change batch changes, read back as whole tables."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

from cashcycle.functions import batch as B
from cashcycle.operators.advances import amend_advances, apply_advances, void_advances
from cashcycle.sources import tables as S

from tests.conftest import data_dir

NOW = datetime(2026, 5, 1)
NAMES = ("advance_payments", "advance_payment_adjustments", "dealer_orders", "payments")


def _rows(df):
    return sorted(map(str, df.collect()))


def test_versions_of_changes_on_top_of_each_other(spark, scratch_dir):
    root, out = data_dir("sf0.001"), f"{scratch_dir}/versions"
    schema = S.read_table(spark, root, "change_requests").schema
    free = [r.id for r in S.read_table(spark, root, "advance_payments").join(
        S.read_table(spark, root, "advance_payment_adjustments").selectExpr("advance_payment_id AS id"), "id", "left_anti").orderBy("id").limit(2).collect()]
    order = S.read_table(spark, root, "dealer_orders").first().id
    # Requests made up for the test: edit two advances, use one of them, edit the other again and delete it.
    steps = [
        (amend_advances, "advance.update", free[0], {"amount": 900, "payment_date": "2026-01-02"}, True),
        (amend_advances, "advance.update", free[1], {"amount": 800, "payment_date": "2026-01-02"}, True),
        (apply_advances, "advance.adjust", free[0], {"order_id": order, "adjusted_amount": 900}, True),
        (amend_advances, "advance.update", free[1], {"amount": 700, "payment_date": "2026-01-03"}, True),
        (void_advances, "advance.delete", free[1], {}, False),
    ]
    version, tables = root, {name: S.read_table(spark, root, name) for name in NAMES}
    for k, (apply, kind, target, body, timed) in enumerate(steps):
        log = spark.createDataFrame([(f"r{k}", k, kind, target, json.dumps(body), NOW, "web")], schema)
        batch = apply(tables, log, NOW) if timed else apply(tables, log)
        assert batch.outcome.first().outcome in ("accepted", "deleted")
        version = B.publish_batch(spark, batch, version, out, "step")
        tables |= {name: B.materialize(df.coalesce(1)) for name, df in batch.frames().items()}
        held = [spark.read.parquet(str(p)).count() for p in Path(version).glob("*.changes.parquet")]
        assert sum(held) == 1
    for name in NAMES:
        assert _rows(S.read_current(spark, version, name)) == _rows(tables[name]), name
    whole = S.compact(spark, version, out, NAMES)
    for name in NAMES:
        assert _rows(S.read_table(spark, whole, name)) == _rows(tables[name]) == _rows(S.read_current(spark, whole, name)), name


def test_a_missing_version_is_not_published(spark, scratch_dir):
    assert not S.is_published(spark, f"{scratch_dir}/nothing-here")
