"""Late-payment risk of open credit orders, learned from credit orders already due.

A credit order is *late* when the money paid by its due date (recovery date,
else credit date) does not cover its amount. That is the payment rows dated on
or before it, and what was paid at booking: the order's paid amount beyond all
its payment rows. Orders due before ``as_of`` carry that label; a logistic
regression (Spark ML, trained on the executors) learns it from features known
when the order is booked, and scores the open credit orders that are not due
yet. An open order already due has its answer and is not predicted.

The dealer's track record enters as a smoothed late rate over the dealer's
other labelled orders (leave-one-out for training rows), computed with
aggregates so that a dealer with a large share of orders is pre-aggregated
rather than gathered in one task.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashcycle.functions.rules import date_lit, due_date

FEATURES = ["log_amount", "credit_days", "non_pacs", "has_rep", "dealer_late_rate", "dealer_history", "booking_month"]
# Weight of the overall late rate when smoothing a dealer's own rate.
PRIOR_WEIGHT = 5.0


def credit_orders(t: dict[str, DataFrame], as_of) -> DataFrame:
    """Credit orders with due date, booking features and, once due, the late label."""
    o = t["dealer_orders"].where(F.upper(F.trim("payment_type")) == "CREDIT")
    o = o.withColumn("due", due_date())
    pays = t["payments"].select(F.col("order_id").alias("_p_order"), F.col("amount").alias("_p_amount"), F.col("date").alias("_p_date"))
    dues = o.select(F.col("id").alias("_d_id"), F.col("due").alias("_d_due"))
    in_time = F.to_date("_p_date") <= F.col("_d_due")
    paid_by_due = (
        pays.join(dues, F.col("_p_order") == F.col("_d_id"), "inner")
        .groupBy("_p_order")
        .agg(F.sum(F.when(in_time, F.col("_p_amount"))).alias("_paid_by_due"), F.sum("_p_amount").alias("_paid_in_rows"))
    )
    zero = F.lit(0)
    at_booking = F.greatest(F.coalesce("paid_amount", zero) - F.coalesce("_paid_in_rows", zero), zero)
    d = t["dealers"].select(F.col("id").alias("_dealer_key"), "party_type")
    out = (
        o.join(paid_by_due, o.id == F.col("_p_order"), "left")
        .join(d, o.dealer_id == F.col("_dealer_key"), "left")
        .select(
            "id", "dealer_id", "due", "amount", "outstanding",
            F.log1p(F.greatest(F.col("amount"), F.lit(0)).cast("double")).alias("log_amount"),
            F.coalesce(F.datediff("due", F.to_date("order_date")), F.lit(0)).cast("double").alias("credit_days"),
            (F.col("party_type") == "NON_PACS").cast("double").alias("non_pacs"),
            F.col("employee_id").isNotNull().cast("double").alias("has_rep"),
            F.month("order_date").cast("double").alias("booking_month"),
            F.when(
                F.col("due") < date_lit(as_of),
                (F.coalesce("_paid_by_due", zero) + at_booking < F.col("amount")).cast("double"),
            ).alias("late"),
        )
    )
    return out


def with_dealer_rate(df: DataFrame, labelled: DataFrame, rows_in_labelled: bool = True) -> DataFrame:
    """Smoothed late rate over the dealer's labelled orders.

    When ``df``'s rows are themselves among ``labelled``, each row's own label
    is left out of its dealer's rate.
    """
    per_dealer = labelled.groupBy(F.col("dealer_id").alias("_rd")).agg(
        F.sum("late").alias("_late_sum"), F.count(F.lit(1)).alias("_n")
    )
    overall = labelled.agg(F.avg("late").alias("_prior"))
    counted = F.col("late").isNotNull() & F.lit(rows_in_labelled)
    own = F.when(counted, F.col("late")).otherwise(F.lit(0.0))
    own_n = F.when(counted, F.lit(1)).otherwise(F.lit(0))
    others_late = F.coalesce(F.col("_late_sum"), F.lit(0.0)) - own
    others_n = F.coalesce(F.col("_n"), F.lit(0)) - own_n
    return (
        df.join(per_dealer, df.dealer_id == F.col("_rd"), "left")
        .crossJoin(F.broadcast(overall))
        .withColumn(
            "dealer_late_rate",
            (others_late + F.lit(PRIOR_WEIGHT) * F.col("_prior")) / (others_n + F.lit(PRIOR_WEIGHT)),
        )
        .withColumn("dealer_history", F.log1p(others_n.cast("double")))
        .drop("_rd", "_late_sum", "_n", "_prior")
    )


def train(labelled: DataFrame) -> PipelineModel:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="late", maxIter=50, regParam=0.01, standardization=True)
    return Pipeline(stages=[assembler, lr]).fit(labelled)


def risk_scores(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Probability of being late for every row of ``df``."""
    scored = model.transform(df)
    return scored.withColumn("risk", F.get(vector_to_array(F.col("probability")), 1)).drop(
        "features", "rawPrediction", "probability", "prediction"
    )


def late_payment_risk(t: dict[str, DataFrame], as_of) -> DataFrame:
    """Each open credit order's chance of not being paid by its due date; 1 or 0 for orders already due."""
    orders = credit_orders(t, as_of)
    labelled = orders.where(F.col("late").isNotNull())
    features = with_dealer_rate(orders, labelled)
    model = train(features.where(F.col("late").isNotNull()))
    open_orders = features.where(F.col("outstanding") > 0)
    return risk_scores(model, open_orders).select(
        "id", "dealer_id", F.col("due").alias("due_date"), "outstanding",
        (F.col("due") < date_lit(as_of)).alias("already_due"), F.coalesce("late", "risk").cast("double").alias("risk"),
    )
