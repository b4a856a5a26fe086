"""Credit control: who went past a credit limit, which advances could settle which orders, how long money takes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashcycle.functions.running import day_of, running_sums

#: Money in one block of a dealer's running totals; a block holds some hundred orders.
_MONEY_BLOCK = 10_000_000
#: What one order or payment changes in a balance; more digits would take three times the bytes in each shuffled row.
_CHANGE = "decimal(18,2)"


def booking_money(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """``orders`` with ``booked``: money paid at booking, which has no payment row of its own."""
    paid = payments.groupBy(F.col("order_id").alias("_paid_order")).agg(F.sum("amount").alias("_paid"))
    booked = F.greatest(F.col("paid_amount") - F.coalesce("_paid", F.lit(0)), F.lit(0))
    return orders.join(paid, F.col("id") == F.col("_paid_order"), "left").withColumn("booked", booked).drop("_paid_order", "_paid")


def credit_limit_breaches(t: dict[str, DataFrame]) -> DataFrame:
    """Credit orders that took their dealer's unpaid balance past its credit limit when they were placed.

    The balance counts all of the dealer's orders up to this one, less money
    paid at booking and payments dated before the order. A limit of zero or
    NULL means that none is set; staying exactly at the limit is no breach.
    """
    # Orders without a dealer and the ids of payments change no result. Without them, the running sums and their
    # day totals look up a payment's dealer from the same columns, which are shuffled once for both.
    owned = t["dealer_orders"].where("dealer_id IS NOT NULL").withColumn("_credit", F.upper(F.trim("payment_type")) == "CREDIT")
    orders = booking_money(owned, t["payments"]).select(
        "dealer_id", F.col("order_date").alias("date"), F.lit(0).alias("_later"), "id",
        (F.col("amount") - F.col("booked")).cast(_CHANGE).alias("_change"), "_credit")
    owners = owned.select(F.col("id").alias("_order"), "dealer_id")
    payments = t["payments"].where("date IS NOT NULL").join(owners, F.col("order_id") == F.col("_order")).select(
        "dealer_id", "date", F.lit(1).alias("_later"), F.lit(None).cast("long").alias("id"),
        (-F.col("amount")).cast(_CHANGE).alias("_change"), F.lit(False).alias("_credit"))
    exposed = running_sums(
        orders.unionByName(payments), "dealer_id", day_of("date"), ["date", "_later", "id"], {"exposure": "_change"})
    limits = t["dealers"].where("credit_limit > 0").select(F.col("id").alias("_dealer"), "credit_limit")
    return exposed.where("_credit").join(limits, F.col("dealer_id") == F.col("_dealer")).where("exposure > credit_limit").select(
        "id", "dealer_id", "date", "credit_limit", F.col("exposure").cast("decimal(38,2)"),
        (F.col("exposure") - F.col("credit_limit")).cast("decimal(38,2)").alias("excess"),
    ).withColumnsRenamed({"id": "order_id", "date": "order_date"})


def _queue(rows: DataFrame, time: str, name: str) -> DataFrame:
    """A dealer's advances or orders laid end to end: place in the queue, and the stretch of money that each covers."""
    placed = running_sums(
        rows.withColumn("_one", F.lit(1)), "dealer_id", day_of(time), [time, "id"], {"_end": "_money", "_place": "_one"})
    return placed.select(
        "dealer_id", F.col("id").alias(name), F.col("_place").alias(f"_{name}_place"),
        (F.col("_end") - F.col("_money")).alias(f"_{name}_from"), F.col("_end").alias(f"_{name}_to"))


def allocate_advances(t: dict[str, DataFrame]) -> DataFrame:
    """Adjustments that would settle each dealer's unpaid orders from its unused advances, oldest first.

    Both queues are stretches on one line of money. Every point where an
    advance or an order ends closes one piece, which belongs to the first
    advance and the first order not yet used up. Their places are running
    counts of the ends before it, so no advance is compared with other orders.
    """
    adjustments = t["advance_payment_adjustments"]
    used = adjustments.groupBy(F.col("advance_payment_id").alias("_of")).agg(F.sum("adjusted_amount").alias("_used"))
    promised = adjustments.where("payment_id IS NULL").groupBy(F.col("order_id").alias("_of")).agg(F.sum("adjusted_amount").alias("_used"))

    def left_over(rows: DataFrame, money: str, taken: DataFrame, time: str) -> DataFrame:
        rest = (F.col(money) - F.coalesce("_used", F.lit(0))).cast("decimal(22,2)")
        return rows.join(taken, F.col("id") == F.col("_of"), "left").select("dealer_id", "id", time, rest.alias("_money")).where("_money > 0")

    advances = _queue(left_over(t["advance_payments"], "amount", used, "payment_date"), "payment_date", "advance_payment_id")
    orders = _queue(
        left_over(t["dealer_orders"].where("outstanding > 0"), "outstanding", promised, "order_date"), "order_date", "order_id")
    ends = advances.select("dealer_id", F.col("_advance_payment_id_to").alias("_to"), F.lit(1).alias("_a"), F.lit(0).alias("_o")).unionByName(
        orders.select("dealer_id", F.col("_order_id_to").alias("_to"), F.lit(0).alias("_a"), F.lit(1).alias("_o")))
    points = ends.groupBy("dealer_id", "_to").agg(F.sum("_a").alias("_a"), F.sum("_o").alias("_o"))
    pieces = running_sums(
        points, "dealer_id", F.floor(F.col("_to") / _MONEY_BLOCK), ["_to"], {"_advances": "_a", "_orders": "_o"}
    ).select(
        "dealer_id", (F.col("_advances") - F.col("_a") + 1).alias("_advance_payment_id_place"),
        (F.col("_orders") - F.col("_o") + 1).alias("_order_id_place"))
    met = pieces.join(advances, ["dealer_id", "_advance_payment_id_place"]).join(orders, ["dealer_id", "_order_id_place"])
    shared = F.least("_advance_payment_id_to", "_order_id_to") - F.greatest("_advance_payment_id_from", "_order_id_from")
    return met.select("advance_payment_id", "order_id", "dealer_id", shared.cast("decimal(22,2)").alias("adjusted_amount"))


def _reached(events: DataFrame, orders: DataFrame, amount: str, time: str, goal: str, name: str) -> DataFrame:
    """order -> the day on which its events' running sum of ``amount`` first reaches ``goal``."""
    so_far = Window.partitionBy("_order").orderBy(time, "_event").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    of_order = events.select(F.col("order_id").alias("_order"), F.col("id").alias("_event"), F.col(amount).alias("_part"), F.col(time))
    return (
        of_order.join(orders.select("id", F.col(goal).alias("_goal")), F.col("_order") == F.col("id"))
        .withColumn("_sum", F.sum("_part").over(so_far)).where("_sum >= _goal")
        .groupBy(F.col("_order").alias(f"_{name}_order")).agg(F.min(F.to_date(time)).alias(name)))


def cash_cycle_times(t: dict[str, DataFrame]) -> DataFrame:
    """Per order month and zone manager: orders, how many were dispatched, delivered and paid in full, and median days.

    Days count from the order date and are negative for events dated before
    it. Money paid at booking counts first, on the order date. Orders without
    quantity or amount are left out.
    """
    orders = booking_money(t["dealer_orders"].where("qty > 0 AND amount > 0"), t["payments"]).select(
        "id", "employee_id", "qty", F.to_date("order_date").alias("_day"), (F.col("amount") - F.col("booked")).alias("_owed"))
    dispatched = _reached(t["dispatch"], orders, "dispatch_qty", "dispatch_date", "qty", "dispatched")
    paid = _reached(t["payments"], orders.where("_owed > 0"), "amount", "date", "_owed", "paid")
    delivered = t["delivery_proof"].groupBy(F.col("order_id").alias("_delivered_order")).agg(
        F.min(F.coalesce("delivery_date", F.to_date("upload_date"))).alias("delivered"))
    for event in (dispatched, delivered, paid):
        orders = orders.join(event, F.col("id") == F.col(event.columns[0]), "left")
    zones = t["employees"].select(F.col("id").alias("_rep"), "zm_name")
    days = orders.join(zones, F.col("employee_id") == F.col("_rep"), "left").select(
        F.year("_day").alias("year"), F.month("_day").alias("month"), F.coalesce("zm_name", F.lit("Unassigned")).alias("zm_name"),
        F.datediff("dispatched", "_day").alias("_dispatch"), F.datediff("delivered", "_day").alias("_delivery"),
        F.when(F.col("_owed") <= 0, 0).otherwise(F.datediff("paid", "_day")).alias("_payment"))
    return days.groupBy("year", "month", "zm_name").agg(
        F.count(F.lit(1)).alias("orders"), F.count("_dispatch").alias("dispatched"), F.count("_delivery").alias("delivered"),
        F.count("_payment").alias("paid"), F.median("_dispatch").alias("dispatch_days"),
        F.median("_delivery").alias("delivery_days"), F.median("_payment").alias("payment_days"))
