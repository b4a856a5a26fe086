"""Running sums per key, on rows made up for the tests."""

from __future__ import annotations

from datetime import datetime

from cashcycle.functions.running import day_of, running_sums

ROWS = [
    (7, datetime(2026, 1, 2), 1, 5), (7, datetime(2026, 1, 1), 2, 3), (7, None, 3, 1), (7, datetime(2026, 1, 2), 4, None),
    (0, datetime(2026, 1, 1), 5, 10), (0, datetime(2026, 1, 3), 6, 20),
    (None, datetime(2026, 1, 1), 7, 100), (None, datetime(2026, 1, 2), 8, 200), (None, datetime(2026, 1, 2), 8, 200),
]


def _summed(spark):
    rows = spark.createDataFrame(ROWS, "dealer_id long, date timestamp_ntz, id long, money long")
    return running_sums(rows, "dealer_id", day_of("date"), ["date", "id"], {"total": "money"})


def test_rows_without_a_key_have_sums_of_their_own(spark):
    found = _summed(spark)
    assert found.columns == ["dealer_id", "date", "id", "money", "total"]
    assert sorted((r.id, r.dealer_id, r.total) for r in found.collect()) == [
        (1, 7, 9), (2, 7, 4), (3, 7, 1), (4, 7, 9), (5, 0, 10), (6, 0, 30), (7, None, 100), (8, None, 300), (8, None, 500)]


def test_rows_are_shuffled_once(spark):
    """Besides the rows, only block totals move: to be added up, to be summed per key, and back to their blocks."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        plan = _summed(spark)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(name, before)
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 4, plan
