"""Corrections made on the ledger page, and the ledgers that they change.

Corrections of orders and of payments meet in their order: a corrected payment
changes what a later correction of its order finds paid, and the other way
round. So both kinds are applied in one sequence per order, and only orders
that a correction names are read into it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cashcycle.functions import batch as B
from cashcycle.functions.checkpoints import materialize
from cashcycle.functions.fold import fold_by_key
from cashcycle.operators import in_turn, ledger
from cashcycle.plans.change_log import ANSWER, BOOKS, ROW_JSON, typed_fields, union_all

_ORDER, _PAYMENT = "ledger.order.update", "ledger.payment.update"


def _group(order: Column, payment: Column) -> Column:
    """An order's group; a payment without an order is one of its own."""
    return F.coalesce(F.concat(F.lit("o"), order), F.concat(F.lit("p"), payment))


def _concerned(t: dict[str, DataFrame], asked: DataFrame) -> dict[str, DataFrame]:
    """The few orders and payments in groups that a request names, with their ``group``."""
    named = asked.select("group").distinct()
    groups = {"dealer_orders": _group(F.col("id"), F.lit(None)), "payments": _group(F.col("order_id"), F.col("id"))}
    return {name: materialize(t[name].withColumn("group", group).join(named, "group", "left_semi")) for name, group in groups.items()}


def _corrected(t: dict[str, DataFrame], concerned: dict[str, DataFrame], asked: DataFrame, now: datetime) -> tuple[DataFrame, dict[str, DataFrame]]:
    """(request_id, outcome, reason) of the corrections, and the rows of orders and payments that they change."""
    named = asked.select("group").distinct()
    stored = [
        rows.select("group", F.lit(-1).cast("long").alias("seq"), F.lit(name).alias("kind"), F.to_json(F.struct(*t[name].columns), ROW_JSON).alias("row"))
        for name, rows in concerned.items()]
    masters = asked.withColumns({"dealer_known": F.lit(None).cast("long"), "product_known": F.lit(None).cast("long")})
    requests = masters.select("group", "seq", "kind", "request_id", F.col("target_id").alias("target"), typed_fields().alias("typed"), F.to_json("fields").alias("texts"))
    ends = named.select("group", F.lit(2 ** 62).alias("seq"), F.lit(in_turn.END).alias("kind"))
    stream = union_all([requests, *stored, ends]).withColumn("now", F.lit(now.strftime("%Y-%m-%dT%H:%M:%S.%f")))
    folded = materialize(
        fold_by_key(stream, ["group"], ["seq"], in_turn.open_books, in_turn.take_turn, T.StructType.fromDDL(ANSWER))
        .where("outcome IS NOT NULL OR books IS NOT NULL"))
    books = folded.where("books IS NOT NULL").select(F.from_json("books", BOOKS).alias("b"))
    rows = {name: materialize(books.select(F.explode(F.col("b.rows")[name]).alias("r")).select(
        F.from_json("r", t[name].schema, ROW_JSON).alias("r")).select("r.*")) for name in t}
    return folded.where("outcome IS NOT NULL").drop("books"), rows


def restate_ledgers(t: dict[str, DataFrame], raw: DataFrame, now: datetime) -> B.ChangeBatch:
    """Apply corrections of orders and payments together in seq order, and reissue the ledgers that they reach.

    The outcome is the whole ledger, with running balances, of every dealer of
    which an accepted request corrects an order or a payment. Each entry
    carries its order, what that order still owes, and whether the entry itself
    was corrected. Orders that no accepted request concerns keep their stored
    figures. A correction of a payment without an order changes no ledger.
    """
    t = {name: t[name] for name in ("dealer_orders", "payments")}
    requests = B.requests_of(raw, _ORDER, _PAYMENT)
    on_payment = F.col("kind") == _PAYMENT
    owner = t["payments"].select(F.col("id").alias("_payment"), F.col("order_id").alias("_order"))
    order = F.when(on_payment, F.col("_order")).otherwise(F.col("target_id"))
    group = F.coalesce(_group(order, F.col("target_id")), F.concat(F.lit("r"), "request_id"))
    asked = materialize(
        requests.join(owner, on_payment & (F.col("target_id") == F.col("_payment")), "left")
        .withColumns({"order_id": order, "group": group}).drop("_payment", "_order"))
    concerned = _concerned(t, asked)
    answers, rows = _corrected(t, concerned, asked, now)
    tables = {name: B.upserted(t[name], rows[name]) for name in t}

    judged = materialize(asked.select("request_id", "seq", "kind", "payload", "target_id", "order_id").join(answers, "request_id"))
    accepted = judged.where("outcome = 'accepted'")
    entry = F.when(F.col("kind") == _PAYMENT, ledger.PAYMENT).otherwise(ledger.ORDER)
    edited = accepted.select(entry.alias("type"), F.col("target_id").alias("ref_id"), F.lit(True).alias("_edited")).distinct()
    reached = materialize(
        concerned["dealer_orders"].join(accepted.select(F.col("order_id").alias("id")), "id", "left_semi").select("dealer_id").distinct())
    # The entries below need the orders three times, and their balances once more: they are put together once.
    now_orders = tables["dealer_orders"].frame().select("id", "dealer_id", "order_date", "amount", "outstanding")
    own = materialize(now_orders.join(reached, "dealer_id", "left_semi"))
    moves = ledger.ledger_moves({"dealer_orders": own, "payments": tables["payments"].frame()})
    owed = own.select(F.col("id").alias("order_id"), "outstanding")
    lines = ledger.running_balance(moves).join(owed, "order_id").join(edited, ["type", "ref_id"], "left").select(
        "dealer_id", "type", "ref_id", "date", "debit", "credit", "balance", "order_id", "outstanding",
        F.coalesce("_edited", F.lit(False)).alias("corrected"))
    refused = judged.where("outcome = 'rejected'").select("request_id", "seq", "kind", "payload", "reason")
    return B.ChangeBatch(lines, tables, refused)
