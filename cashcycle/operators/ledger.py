"""Dealer ledgers: orders debit, payments credit, with running balances.

The running balance is a cumulative sum per dealer. A single window over a
dealer would sort that dealer's whole history in one task, so a dealer with a
large share of orders would become one long task. The balance is instead split
by day: each (dealer, day) partition holds a window running sum, and each day's
opening balance comes from per-day subtotals, which are few per dealer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashcycle.functions.period import Period, period_condition
from cashcycle.functions.rules import date_lit, due_date
from cashcycle.functions.running import day_of, running_sums

ORDER = "ORDER"
PAYMENT = "PAYMENT"


def _order_details(t: dict[str, DataFrame]) -> DataFrame:
    """Orders with the product, rep and dealer details every ledger entry carries."""
    o = t["dealer_orders"]
    p = t["products"].select(F.col("id").alias("_product_key"), F.col("name").alias("product_name"), "product_code")
    e = t["employees"].select(
        F.col("id").alias("_emp_key"),
        F.col("name").alias("employee_name"),
        F.col("emp_code").alias("employee_code"),
        "zm_name",
    )
    d = t["dealers"].select(F.col("id").alias("_dealer_key"), "dealer_name", F.col("phone").alias("mobile"), "address")
    return (
        o.join(p, o.product_id == F.col("_product_key"), "left")
        .join(e, o.employee_id == F.col("_emp_key"), "left")
        .join(d, o.dealer_id == F.col("_dealer_key"), "left")
        .drop("_product_key", "_emp_key", "_dealer_key")
    )


_SHARED = [
    "qty", "rate", "amount", "payment_type", "paid_amount", "outstanding", "payment_status",
]
_DETAILS = [
    "product_name", "product_code", "employee_name", "employee_code", "zm_name", "dealer_name", "mobile", "address",
]


def _zero_money() -> F.Column:
    return F.lit(0).cast("decimal(10,2)")


def ledger_entries(t: dict[str, DataFrame]) -> DataFrame:
    """Every dealer's entries: one ORDER debit per order, one PAYMENT credit per paid order row.

    Payments meet their orders before these get their details, so that orders
    are shuffled with the ids of product, rep and dealer instead of their names.
    """
    orders = _order_details(t).select(
        "dealer_id",
        F.lit(ORDER).alias("type"),
        F.col("id").alias("ref_id"),
        F.col("order_date").alias("date"),
        F.col("amount").alias("debit"),
        _zero_money().alias("credit"),
        *_SHARED,
        "status",
        "credit_due_date",
        "recovery_due_date",
        "notes",
        *_DETAILS,
        F.col("id").alias("order_id"),
        F.lit(None).cast("string").alias("mode"),
        F.lit(None).cast("string").alias("reference_no"),
    )
    pay = t["payments"].select(
        F.col("id").alias("_pay_id"),
        F.col("order_id").alias("_pay_order"),
        F.col("amount").alias("_pay_amount"),
        F.col("date").alias("_pay_date"),
        F.col("status").alias("_pay_status"),
        F.col("notes").alias("_pay_notes"),
        F.col("mode").alias("_pay_mode"),
        F.col("reference_no").alias("_pay_ref"),
    )
    o = t["dealer_orders"]
    payments = _order_details(t | {"dealer_orders": pay.join(o, pay._pay_order == o.id, "inner")}).select(
        "dealer_id",
        F.lit(PAYMENT).alias("type"),
        F.col("_pay_id").alias("ref_id"),
        F.col("_pay_date").alias("date"),
        _zero_money().alias("debit"),
        F.col("_pay_amount").alias("credit"),
        *_SHARED,
        F.col("_pay_status").alias("status"),
        "credit_due_date",
        "recovery_due_date",
        F.col("_pay_notes").alias("notes"),
        *_DETAILS,
        F.col("_pay_order").alias("order_id"),
        F.col("_pay_mode").alias("mode"),
        F.col("_pay_ref").alias("reference_no"),
    )
    return orders.unionByName(payments)


def ledger_moves(t: dict[str, DataFrame]) -> DataFrame:
    """The minimal entry rows a balance needs: dealer, type, ref, date, debit, credit, and the order."""
    o = t["dealer_orders"]
    orders = o.select(
        "dealer_id", F.lit(ORDER).alias("type"), F.col("id").alias("ref_id"), F.col("order_date").alias("date"),
        F.col("amount").alias("debit"), _zero_money().alias("credit"), F.col("id").alias("order_id"),
    )
    owner = o.select(F.col("id").alias("_order_key"), F.col("dealer_id").alias("_owner"))
    p = t["payments"]
    payments = p.join(owner, p.order_id == F.col("_order_key"), "inner").select(
        F.col("_owner").alias("dealer_id"), F.lit(PAYMENT).alias("type"), F.col("id").alias("ref_id"), "date",
        _zero_money().alias("debit"), F.col("amount").alias("credit"), "order_id",
    )
    return orders.unionByName(payments)


def running_balance(moves: DataFrame) -> DataFrame:
    """Add ``balance``: running sum of debit - credit per dealer, in (date, type, ref_id) order.

    Entries are sorted within a dealer's day only; each day opens with the sum
    of the day totals before it.
    """
    changes = moves.withColumn("_delta", F.col("debit") - F.col("credit"))
    summed = running_sums(changes, "dealer_id", day_of("date"), ["date", "type", "ref_id"], {"balance": "_delta"})
    return summed.withColumn("balance", F.col("balance").cast("decimal(38,2)")).drop("_delta")


def _in_period(entries: DataFrame, period: Period | None) -> DataFrame:
    """Entries dated in the period; their balances include everything before it."""
    inside = period_condition("date", period)
    return entries if inside is None else entries.where(inside)


def ledger_balance(t: dict[str, DataFrame], period: Period | None = None) -> DataFrame:
    """Each dealer's entries in the period with the running balance after each one."""
    return _in_period(running_balance(ledger_moves(t)), period).select("dealer_id", "type", "ref_id", "date", "debit", "credit", "balance")


def ledger_statement(t: dict[str, DataFrame], period: Period | None) -> DataFrame:
    """Per dealer: debits, credits and closing balance of its entries in the period.

    Balances are computed over the whole ledger first and only then filtered,
    so the closing balance includes everything before the period.
    """
    bal = ledger_balance(t, period)
    per_dealer = bal.groupBy(F.col("dealer_id").alias("_dealer")).agg(
        F.sum("debit").alias("_debit"),
        F.sum("credit").alias("_credit"),
        F.max_by("balance", F.struct("date", "type", "ref_id")).alias("_closing"),
    )
    d = t["dealers"]
    return d.join(per_dealer, d.id == F.col("_dealer"), "left").select(
        F.col("id").alias("dealer_id"),
        "dealer_name",
        F.col("phone").alias("mobile"),
        "address",
        F.coalesce(F.col("_debit"), F.lit(0)).cast("decimal(20,2)").alias("total_debit"),
        F.coalesce(F.col("_credit"), F.lit(0)).cast("decimal(20,2)").alias("total_credit"),
        F.coalesce(F.col("_closing"), F.lit(0)).cast("decimal(38,2)").alias("closing_balance"),
    )


def _money_text(c) -> F.Column:
    return F.concat(F.lit("Rs "), c.cast("decimal(38,2)").cast("string"))


def _present(c: str) -> F.Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def statement_lines(t: dict[str, DataFrame], period: Period | None = None) -> DataFrame:
    """Printable statement lines for every dealer's ledger entries in the period, with their true balance.

    Texts are put together before the balance is summed, so that an entry is
    shuffled with what its line prints and nothing else.
    """
    is_pay = F.col("type") == PAYMENT
    mode = F.when(_present("mode"), F.col("mode")).otherwise(F.lit("-"))
    ref_suffix = F.when(_present("reference_no"), F.concat(F.lit(" / "), F.col("reference_no"))).otherwise(F.lit(""))
    code = F.when(_present("product_code"), F.col("product_code")).otherwise(F.lit(""))
    pname = F.when(_present("product_name"), F.col("product_name")).otherwise(F.lit("-"))
    order_part = F.trim(F.concat(code, F.lit(" "), pname))
    notes = F.when(_present("notes"), F.col("notes")).otherwise(F.lit("-"))
    ref_note = F.when(_present("reference_no"), F.concat(F.lit(" / Ref: "), F.col("reference_no"))).otherwise(F.lit(""))

    def money_or_dash(c):
        return F.when(F.col(c) == 0, F.lit("-")).otherwise(_money_text(F.col(c)))

    lines = ledger_entries(t).select(
        "dealer_id",
        "type",
        "ref_id",
        "date",
        "debit",
        "credit",
        F.when(is_pay, F.concat(mode, ref_suffix)).otherwise(order_part).alias("particulars"),
        F.when(~is_pay, F.col("qty")).alias("qty"),
        F.when(~is_pay, F.col("rate")).alias("rate"),
        F.concat(
            F.when(_present("employee_name"), F.col("employee_name")).otherwise(F.lit("-")),
            F.lit(" / "),
            F.when(_present("zm_name"), F.col("zm_name")).otherwise(F.lit("-")),
        ).alias("rep"),
        F.when(is_pay, F.concat(notes, ref_note)).otherwise(notes).alias("notes"),
    )
    return _in_period(running_balance(lines), period).select(
        "dealer_id",
        "type",
        "ref_id",
        F.date_format("date", "d/M/yyyy").alias("day"),
        "particulars",
        F.when(is_pay, F.lit("-")).otherwise(F.coalesce(F.col("qty"), F.lit(0)).cast("string")).alias("qty"),
        F.when(is_pay, F.lit("-")).otherwise(_money_text(F.col("rate"))).alias("rate"),
        "rep",
        money_or_dash("debit").alias("debit"),
        money_or_dash("credit").alias("credit"),
        _money_text(F.col("balance")).alias("balance"),
        "notes",
    )


def dealer_position(t: dict[str, DataFrame], as_of) -> DataFrame:
    """One line per dealer: receivables, overdue money, unused advances and ledger balance.

    A dealer's last ledger balance equals its debits minus its credits, so it is
    an aggregate here and needs no ordered window.
    """
    o = t["dealer_orders"]
    owes = F.col("outstanding") > 0
    orders = o.groupBy(F.col("dealer_id").alias("_d")).agg(
        F.count(F.lit(1)).alias("_orders"),
        F.sum(F.when(owes, F.col("outstanding"))).alias("_owed"),
        F.sum(F.when(owes & (due_date() < date_lit(as_of)), F.col("outstanding"))).alias("_overdue"),
    )
    moves = ledger_moves(t).groupBy(F.col("dealer_id").alias("_l")).agg(
        F.sum(F.col("debit") - F.col("credit")).alias("_ledger")
    )
    a = t["advance_payments"]
    adj = t["advance_payment_adjustments"].groupBy("advance_payment_id").agg(
        F.sum(F.when(F.col("adjusted_amount") > 0, F.col("adjusted_amount")).otherwise(F.lit(0))).alias("_pos")
    )
    adv = (
        a.join(adj, a.id == adj.advance_payment_id, "left")
        .groupBy(F.col("dealer_id").alias("_a"))
        .agg((F.sum("amount") - F.coalesce(F.sum("_pos"), F.lit(0))).alias("_avail"))
    )
    d = t["dealers"]
    return (
        d.join(orders, d.id == F.col("_d"), "left")
        .join(moves, d.id == F.col("_l"), "left")
        .join(adv, d.id == F.col("_a"), "left")
        .select(
            F.col("id").alias("dealer_id"),
            "dealer_name",
            F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint").alias("orders"),
            F.coalesce(F.col("_owed"), F.lit(0)).cast("decimal(20,2)").alias("outstanding"),
            F.coalesce(F.col("_overdue"), F.lit(0)).cast("decimal(20,2)").alias("overdue"),
            F.coalesce(F.col("_avail"), F.lit(0)).cast("decimal(23,2)").alias("advance_available"),
            F.coalesce(F.col("_ledger"), F.lit(0)).cast("decimal(38,2)").alias("ledger_balance"),
        )
    )
