"""Derived columns for people: overdue days, proof links, chat messages to send later.

Nothing here sends anything; messages and links are rows in an outbox table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashcycle.functions import text as X
from cashcycle.functions.rules import ts_lit
from cashcycle.operators import registers, reports

_DAY_MICROS = 86_400_000_000


def overdue_days(t: dict[str, DataFrame], now) -> DataFrame:
    """Days past the recovery date, from that date's midnight, rounded up, at least 0."""
    o = t["dealer_orders"]
    micros = F.timestamp_diff("MICROSECOND", F.col("recovery_due_date").cast("timestamp_ntz"), ts_lit(now))
    days = F.when(micros.isNull() | (micros <= 0), F.lit(0)).otherwise(
        F.floor((micros - F.lit(1)) / F.lit(_DAY_MICROS)) + F.lit(1)
    )
    return o.select("id", days.cast("int").alias("overdue_days"))


def classify_proofs(t: dict[str, DataFrame], base_url: str) -> DataFrame:
    """Each proof's document URL and whether it is a shared-drive link or a stored file."""
    p = t["delivery_proof"]
    link = F.col("proof_link")
    image = F.col("image")
    url = F.when(link.isNotNull() & (link != ""), link).when(
        image.isNotNull() & (image != ""), F.concat(F.lit(base_url.rstrip("/") + "/uploads/"), image)
    )
    host = F.lower(F.try_parse_url(F.col("url"), F.lit("HOST")))
    absolute = F.col("url").rlike("^[A-Za-z][A-Za-z0-9+.-]*:")
    drive = absolute & ((host == "drive.google.com") | host.endswith(".drive.google.com"))
    return p.select("id", url.alias("url")).select(
        "id",
        "url",
        F.when(F.col("url").isNull(), F.lit("none"))
        .when(F.coalesce(drive, F.lit(False)), F.lit("drive"))
        .otherwise(F.lit("file"))
        .alias("kind"),
    )


def _dash(c: str) -> F.Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("-"))


def _outbox(df: DataFrame, kind: str, ref: str, order: str, message: F.Column) -> DataFrame:
    phone = F.col("mobile")
    return df.where(phone.isNotNull() & (phone != "")).select(
        F.lit(kind).alias("kind"),
        F.col(ref).alias("ref_id"),
        F.col(order).alias("order_id"),
        X.chat_recipient(phone).alias("to"),
        message.alias("message"),
    )


def notification_outbox(t: dict[str, DataFrame]) -> DataFrame:
    """One chat message and link per order, dispatch, delivery and payment for the dealer's phone."""
    dealer = F.coalesce(F.col("dealer_name"), F.lit("Customer"))
    orders = _outbox(
        registers.order_register(t), "order", "id", "id",
        F.concat(F.lit("Dear "), dealer, F.lit(", your order #"), F.col("id").cast("string"), F.lit(" for "),
                 _dash("product_name"), F.lit(", qty "), _dash("qty"), F.lit(", amount "), X.money_text(F.col("amount")),
                 F.lit(" has been booked.")),
    )
    dispatches = _outbox(
        registers.dispatch_register(t), "dispatch", "id", "order_id",
        F.concat(F.lit("Dear "), dealer, F.lit(", order #"), F.col("order_id").cast("string"),
                 F.lit(" has been dispatched. Vehicle: "), _dash("vehicle_no"), F.lit(", LR no: "), _dash("lr_no"),
                 F.lit(", product: "), _dash("product_name"), F.lit(".")),
    )
    deliveries = _outbox(
        registers.delivery_register(t), "delivery", "id", "order_id",
        F.concat(F.lit("Dear "), dealer, F.lit(", delivery for order #"), F.col("order_id").cast("string"),
                 F.lit(" is recorded. Delivered: "), F.coalesce(F.col("delivered_qty"), F.lit(0)).cast("string"),
                 F.lit(", pending: "), F.coalesce(F.col("pending_qty"), F.lit(0)).cast("string"), F.lit(".")),
    )
    payments = _outbox(
        registers.payment_register(t), "payment", "id", "order_id",
        F.concat(F.lit("Dear "), dealer, F.lit(", we received "), X.money_text(F.col("amount")),
                 F.lit(" for order #"), F.col("order_id").cast("string"), F.lit(". Balance: "),
                 F.when(F.col("outstanding").isNull(), F.lit("-")).otherwise(X.money_text(F.col("outstanding"))),
                 F.lit(".")),
    )
    out = orders.unionByName(dispatches).unionByName(deliveries).unionByName(payments)
    return out.withColumn("link", X.chat_link(F.col("to"), F.col("message")))


# Reminder wording per tone; the caller chooses the tone.
REMINDER_TONES = {
    "gentle": "This is a gentle reminder",
    "urgent": "This is an urgent reminder",
    "final": "This is a final reminder",
}


def reminder_outbox(t: dict[str, DataFrame], as_of, tone: str = "gentle") -> DataFrame:
    """One payment reminder and chat link per dealer with receivables."""
    opener = REMINDER_TONES.get(tone, REMINDER_TONES["gentle"])
    aging = reports.recovery_aging(t, as_of)
    phone = F.col("mobile")
    msg = F.concat(
        F.lit("Dear "), F.coalesce(F.col("dealer_name"), F.lit("Customer")), F.lit(". " + opener + " that "),
        X.money_text(F.col("total")), F.lit(" is outstanding on your account. Kindly arrange payment."),
    )
    return aging.where(phone.isNotNull() & (phone != "")).select(
        "dealer_id", X.chat_recipient(phone).alias("to"), msg.alias("message")
    ).withColumn("link", X.chat_link(F.col("to"), F.col("message")))
