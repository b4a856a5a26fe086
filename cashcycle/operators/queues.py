"""Work queues: orders waiting for dispatch, delivery proof or payment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashcycle.functions.rules import date_lit


def dispatched_bags(dispatch: DataFrame) -> DataFrame:
    """order_id -> bags dispatched, a row of zero or negative quantity counting as one bag."""
    bags = F.when(F.col("dispatch_qty") > 0, F.col("dispatch_qty")).otherwise(F.lit(1)).cast("bigint")
    return dispatch.groupBy("order_id").agg(F.sum(bags).alias("_dispatched"))


def pending_orders(t: dict[str, DataFrame], as_of) -> DataFrame:
    """Orders with undispatched bags, with pending value and days waiting.

    Stored pending_qty and status are ignored: the queue is rebuilt from the
    dispatch rows, which are aggregated per order before the join.
    """
    o = t["dealer_orders"]
    disp = dispatched_bags(t["dispatch"])
    dealers = t["dealers"].select(F.col("id").alias("_dealer_key"), "dealer_name", F.col("phone").alias("dealer_phone"))
    products = t["products"].select(F.col("id").alias("_product_key"), F.col("name").alias("product_name"), "product_code")
    dispatched = F.coalesce(F.col("_dispatched"), F.lit(0)).cast("bigint")
    q = (
        o.join(disp, o.id == disp.order_id, "left")
        .withColumn("dispatched_qty", dispatched)
        .withColumn("pending_qty_calc", F.col("qty").cast("bigint") - F.col("dispatched_qty"))
        .where(F.col("pending_qty_calc") > 0)
    )
    return (
        q.join(dealers, q.dealer_id == F.col("_dealer_key"), "left")
        .join(products, q.product_id == F.col("_product_key"), "left")
        .select(
            o.id,
            "order_date",
            "dealer_name",
            "dealer_phone",
            "product_name",
            "product_code",
            F.col("qty").alias("ordered_qty"),
            "dispatched_qty",
            F.col("pending_qty_calc").alias("pending_qty"),
            (F.col("pending_qty_calc") * F.col("rate")).cast("decimal(31,2)").alias("pending_amount"),
            F.col("amount").alias("total_amount"),
            "paid_amount",
            "outstanding",
            "status",
            F.datediff(date_lit(as_of), F.to_date("order_date")).alias("days_pending"),
        )
    )


def pending_totals(t: dict[str, DataFrame], as_of) -> DataFrame:
    """Footer totals of the pending queue; zeros when it is empty."""
    q = pending_orders(t, as_of)
    return q.agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("ordered_qty"), F.lit(0)).cast("bigint").alias("ordered_qty"),
        F.coalesce(F.sum("pending_qty"), F.lit(0)).cast("bigint").alias("pending_qty"),
        F.coalesce(F.sum("outstanding"), F.lit(0)).cast("decimal(20,2)").alias("outstanding"),
    )


def dispatchable_orders(t: dict[str, DataFrame]) -> DataFrame:
    """PENDING or PARTIAL orders with a positive remaining quantity, by stored figures."""
    o = t["dealer_orders"].where(F.col("status").isin("PENDING", "PARTIAL"))
    remaining = F.coalesce(F.col("pending_qty"), F.col("qty"))
    o = o.withColumn("remaining_qty", remaining).where(F.col("remaining_qty") > 0)
    d = t["dealers"].select(F.col("id").alias("_dealer_key"), "dealer_name", F.col("phone").alias("mobile"))
    return o.join(d, o.dealer_id == F.col("_dealer_key"), "inner").select(
        "id",
        "amount",
        "qty",
        "pending_qty",
        "order_date",
        F.greatest(F.col("qty") - F.col("remaining_qty"), F.lit(0)).alias("total_dispatched"),
        "remaining_qty",
        "status",
        "dealer_name",
        "mobile",
    )


def deliverable_orders(t: dict[str, DataFrame]) -> DataFrame:
    """DISPATCHED orders awaiting a delivery proof."""
    o = t["dealer_orders"].where(F.col("status") == "DISPATCHED")
    d = t["dealers"].select(F.col("id").alias("_dealer_key"), "dealer_name")
    return o.join(d, o.dealer_id == F.col("_dealer_key"), "inner").select("id", "qty", "pending_qty", "dealer_name")


def payable_orders(t: dict[str, DataFrame]) -> DataFrame:
    """Orders with a proof that still owe money or were never paid by a payment row."""
    o = t["dealer_orders"]
    proofs = t["delivery_proof"].select(F.col("order_id").alias("_proof_order"))
    paid = t["payments"].select(F.col("order_id").alias("_paid_order")).distinct()
    d = t["dealers"].select(F.col("id").alias("_dealer_key"), "dealer_name")
    q = (
        o.join(proofs, o.id == F.col("_proof_order"), "left_semi")
        .join(paid, o.id == F.col("_paid_order"), "left")
        .where((F.col("outstanding") > 0) | F.col("_paid_order").isNull())
    )
    return q.join(d, q.dealer_id == F.col("_dealer_key"), "left").select(
        "id",
        "amount",
        "outstanding",
        F.when(F.col("outstanding") > 0, F.col("outstanding")).otherwise(F.col("amount")).alias("payable_amount"),
        "dealer_name",
    )
