"""Business rules shared by several reports and change batches, each defined once.

All functions return Spark Column expressions, so they stay inside whole-stage
codegen wherever they are used.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Party-type deduction applied before incentive: NON_PACS dealers lose 12.5 %,
# everyone else (PACS, unknown or missing dealer) 22.5 %.
NON_PACS_DEDUCTION = Decimal("0.125")
PACS_DEDUCTION = Decimal("0.225")
# Incentive rates a sheet may be asked for, in percent; anything else means 2.
INCENTIVE_RATES = (2, 3, 4)
DEFAULT_INCENTIVE_RATE = 2
# The dashboard's incentive lists always use 2 %.
DASHBOARD_INCENTIVE_FRACTION = Decimal("0.02")

ZERO_MONEY = Decimal("0.00")


#: The most that a money column of an order or payment holds.
MAX_MONEY = Decimal("99999999.99")
#: The largest quantity that a column holds.
MAX_QUANTITY = 2**31 - 1


def col_or(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_lit(d) -> Column:
    """A DATE literal from a date, datetime or ISO text."""
    if isinstance(d, datetime):
        d = d.date()
    if isinstance(d, date):
        d = d.isoformat()
    return F.lit(d).cast("date")


def ts_lit(t) -> Column:
    """A TIMESTAMP_NTZ literal (no zone) from a datetime, date or ISO text."""
    if isinstance(t, datetime):
        t = t.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(t, date):
        t = t.isoformat() + " 00:00:00"
    return F.lit(t).cast("timestamp_ntz")


def money(value) -> Column:
    return F.lit(Decimal(str(value))).cast("decimal(10,2)")


def due_date(orders_prefix: str = "") -> Column:
    """An order's due date: the recovery date, else the credit date."""
    p = orders_prefix
    return F.coalesce(F.col(f"{p}recovery_due_date"), F.col(f"{p}credit_due_date"))


def deduction(party_type) -> Column:
    """Fraction deducted from sales before incentive, by the dealer's party type."""
    return F.when(col_or(party_type) == F.lit("NON_PACS"), F.lit(NON_PACS_DEDUCTION)).otherwise(
        F.lit(PACS_DEDUCTION)
    )


def incentive_rate(rate) -> int:
    return rate if rate in INCENTIVE_RATES else DEFAULT_INCENTIVE_RATE


def outstanding(amount, paid) -> Column:
    """Money still owed, never below zero."""
    return F.greatest(col_or(amount) - col_or(paid), F.lit(ZERO_MONEY))


def settled_payment_status(paid, owed) -> Column:
    """Payment status recomputed from payment rows."""
    return (
        F.when(col_or(paid) == 0, F.lit("Pending"))
        .when(col_or(owed) == 0, F.lit("Paid"))
        .otherwise(F.lit("Partial"))
    )


def posted_payment_status(owed) -> Column:
    """Payment status after booking or posting a payment: Paid or Partial."""
    return F.when(col_or(owed) == 0, F.lit("Paid")).otherwise(F.lit("Partial"))


def settled_fulfilment_status(has_proof, has_dispatch) -> Column:
    return (
        F.when(col_or(has_proof), F.lit("DELIVERED"))
        .when(col_or(has_dispatch), F.lit("DISPATCHED"))
        .otherwise(F.lit("PENDING"))
    )


def restored_dispatch_status(pending, qty) -> Column:
    """Status of an order after dispatched quantity is given back."""
    return (
        F.when(col_or(pending) == col_or(qty), F.lit("PENDING"))
        .when(col_or(pending) > 0, F.lit("PARTIAL"))
        .otherwise(F.lit("DISPATCHED"))
    )


def blank_to_null(c) -> Column:
    c = col_or(c)
    return F.when(c == F.lit(""), F.lit(None)).otherwise(c)


def is_blank(c) -> Column:
    c = col_or(c)
    return c.isNull() | (c == F.lit(""))
