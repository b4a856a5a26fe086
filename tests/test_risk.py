"""Late-payment risk: the model beats chance and the plain late rate on orders it did not see."""

from __future__ import annotations

from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cashcycle.functions.rules import date_lit
from cashcycle.operators import risk
from cashcycle.sources import tables as S
from tests.conftest import data_dir

AS_OF = date(2026, 4, 1)
CUTOFF = date(2025, 10, 1)


def test_held_out_orders_rank_better_than_chance(spark):
    t = S.load_tables(spark, data_dir("sf0.1"), ["dealer_orders", "payments", "dealers"])
    orders = risk.credit_orders(t, AS_OF).where(F.col("late").isNotNull())
    train = orders.where(F.col("due") < date_lit(CUTOFF))
    held_out = orders.where(F.col("due") >= date_lit(CUTOFF))
    model = risk.train(risk.with_dealer_rate(train, train))
    held_out_features = risk.with_dealer_rate(held_out, train, rows_in_labelled=False)
    scored = model.transform(held_out_features)
    auc = BinaryClassificationEvaluator(labelCol="late", rawPredictionCol="rawPrediction").evaluate(scored)
    assert auc > 0.6, auc
    rate = train.agg(F.avg("late")).first()[0]
    error = lambda guess: F.avg((guess - F.col("late")) ** 2)
    of_model, of_rate = risk.risk_scores(model, held_out_features).agg(error(F.col("risk")), error(F.lit(rate))).first()
    assert of_model < of_rate, (of_model, of_rate)


def test_money_paid_at_booking_counts(spark):
    orders = spark.createDataFrame(
        [(1, 100, 100), (2, 100, 40), (3, 100, 60), (4, 100, 100)], "id long, amount int, paid_amount int"
    ).selectExpr(
        "id", "1L AS dealer_id", "amount", "paid_amount", "amount - paid_amount AS outstanding", "'CREDIT' AS payment_type",
        "timestamp '2026-01-01' AS order_date", "date '2026-02-01' AS credit_due_date", "date '2026-02-01' AS recovery_due_date",
        "1L AS employee_id")
    payments = spark.sql(
        "SELECT * FROM VALUES (3L, 60, timestamp '2026-01-20'), (4L, 100, timestamp '2026-03-01') AS p(order_id, amount, date)")
    dealers = spark.sql("SELECT 1L AS id, 'PACS' AS party_type")
    out = risk.credit_orders({"dealer_orders": orders, "payments": payments, "dealers": dealers}, AS_OF)
    assert {r.id: r.late for r in out.collect()} == {1: 0.0, 2: 1.0, 3: 1.0, 4: 1.0}


def test_scores_every_open_credit_order(spark):
    t = S.load_tables(spark, data_dir("sf0.01"), ["dealer_orders", "payments", "dealers"])
    scored = risk.late_payment_risk(t, AS_OF)
    open_ids = t["dealer_orders"].where(
        (F.upper(F.trim("payment_type")) == "CREDIT") & (F.col("outstanding") > 0)
    ).select("id")
    assert scored.count() == open_ids.count()
    assert scored.where((F.col("risk") < 0) | (F.col("risk") > 1) | F.col("risk").isNull()).count() == 0
