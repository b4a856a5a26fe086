"""Advance change batches: receipts, edits, adjustments against orders, reversals and deletes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cashcycle.functions import batch as B
from cashcycle.functions.fold import fold_by_key
from cashcycle.functions.rules import ts_lit
from cashcycle.sources import changes as C


def post_advances(t: dict[str, DataFrame], raw: DataFrame, now: datetime) -> B.ChangeBatch:
    """Record advances received from existing dealers."""
    a = t["advance_payments"]
    reqs = B.requests_of(raw, "advance.create")
    dealer, amount, pdate = C.whole("dealer_id"), C.decimal2("amount", 12), C.timestamp("payment_date")
    r = reqs.withColumn("dealer_id", dealer.value).withColumn("amount", amount.value).join(
        t["dealers"].select(F.col("id").alias("_dealer_key")), F.col("dealer_id") == F.col("_dealer_key"), "left"
    )
    checks = [
        (~F.col("valid"), "invalid_payload"),
        (C.any_bad(dealer, amount, pdate), "unreadable_field"),
        (F.col("_dealer_key").isNull(), "unknown_dealer"),
        (F.col("amount").isNull() | (F.col("amount") == 0), "missing:amount"),
    ]
    r = r.withColumn("reason", C.first_reason(checks)).withColumn("outcome", B.outcome_of(F.col("reason")))
    acc = B.with_new_ids(r.where(F.col("outcome") == "accepted"), a)
    acc = acc.withColumn("mode", F.coalesce(C.text("mode"), F.lit("NEFT/RTGS"))).withColumn(
        "payment_date", F.coalesce(pdate.value, ts_lit(now))
    )
    new_rows = acc.select(
        "id", "dealer_id", "amount", "mode", C.text("reference_no").alias("reference_no"),
        C.text("remarks").alias("remarks"), "payment_date", ts_lit(now).alias("created_at"),
    ).select(*[F.col(c).cast(a.schema[c].dataType) for c in a.columns])
    outcome = r.join(acc.select("request_id", "id", "mode", "payment_date"), "request_id", "left").select(
        "request_id", "seq", "outcome", "id",
        F.when(F.col("outcome") == "accepted", F.col("dealer_id")).alias("dealer_id"),
        F.when(F.col("outcome") == "accepted", F.col("amount")).alias("amount"),
        "mode", "payment_date",
    )
    return B.ChangeBatch(outcome, {"advance_payments": B.upserted(a, new_rows)}, B.rejects(r))


def amend_advances(t: dict[str, DataFrame], raw: DataFrame, now: datetime) -> B.ChangeBatch:
    """Overwrite advances' amount, mode, reference, remarks and date; never the dealer.

    A request with no amount (or zero) or no date is rejected and leaves the row
    as earlier requests left it; the outcome shows that state.
    """
    a = t["advance_payments"]
    reqs = B.requests_of(raw, "advance.update")
    amount, pdate = C.decimal2("amount", 12), C.timestamp("payment_date")
    snap = a.select(
        F.col("id").alias("_adv_key"), F.col("dealer_id").alias("_dealer"), F.col("amount").alias("_old_amount"),
        F.col("mode").alias("_old_mode"), F.col("payment_date").alias("_old_date"),
    )
    r = reqs.join(snap, F.col("target_id") == F.col("_adv_key"), "left")
    new_amount = F.when(amount.value != 0, amount.value)
    checks = [
        (~F.col("valid"), "invalid_payload"),
        (F.col("_adv_key").isNull(), "unknown_advance"),
        (C.any_bad(amount, pdate), "unreadable_field"),
        (new_amount.isNull(), "missing:amount"),
        (pdate.value.isNull(), "missing:payment_date"),
    ]
    r = r.withColumn("reason", C.first_reason(checks)).withColumn(
        "outcome",
        F.when(F.col("reason").isNull(), F.lit("accepted"))
        .when(F.col("reason") == "unknown_advance", F.lit("unchanged"))
        .otherwise(F.lit("rejected")),
    )
    ok = F.col("outcome") == "accepted"
    state = F.when(
        ok,
        F.struct(
            new_amount.alias("amount"),
            C.text("mode").alias("mode"),
            C.text("reference_no").alias("reference_no"),
            C.text("remarks").alias("remarks"),
            pdate.value.alias("payment_date"),
        ),
    )
    w = Window.partitionBy("target_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    r = r.withColumn("_state", state).withColumn("_after", F.last("_state", ignorenulls=True).over(w))
    known = F.col("_adv_key").isNotNull()
    outcome = r.select(
        "request_id", "seq", "outcome",
        F.when(known, F.col("target_id")).alias("id"),
        F.col("_dealer").alias("dealer_id"),
        F.when(known, F.coalesce(F.col("_after.amount"), F.col("_old_amount"))).cast("decimal(12,2)").alias("amount"),
        F.when(known, F.when(F.col("_after").isNotNull(), F.col("_after.mode")).otherwise(F.col("_old_mode"))).alias("mode"),
        F.when(known, F.coalesce(F.col("_after.payment_date"), F.col("_old_date"))).alias("payment_date"),
    )
    latest = r.where(ok).groupBy(F.col("target_id").alias("_aid")).agg(F.max_by("_state", "seq").alias("_s"))
    edited = ["amount", "mode", "reference_no", "remarks", "payment_date"]
    changed = a.join(latest, a.id == F.col("_aid"), "inner").select(
        *[F.col(f"_s.{c}").cast(a.schema[c].dataType).alias(c) if c in edited else F.col(c) for c in a.columns]
    )
    return B.ChangeBatch(outcome, {"advance_payments": B.upserted(a, changed)}, B.rejects(r))


_ADJ_FOLD = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("_ok", T.BooleanType()),
        T.StructField("_total_after", T.DecimalType(22, 2)),
    ]
)


def _adjust_step(total, row):
    """Accept while the signed total of adjustments stays within the advance."""
    candidate = total + row["_adj"]
    if candidate <= row["_limit"]:
        return candidate, {"request_id": row["request_id"], "_ok": True, "_total_after": candidate}
    return total, {"request_id": row["request_id"], "_ok": False, "_total_after": total}


def signed_totals(adjustments: DataFrame) -> DataFrame:
    return adjustments.groupBy(F.col("advance_payment_id").alias("_st_adv")).agg(
        F.sum("adjusted_amount").alias("_signed")
    )


def apply_advances(t: dict[str, DataFrame], raw: DataFrame, now: datetime) -> B.ChangeBatch:
    """Set parts of advances against orders, refusing any that would exceed the advance.

    The guard sums signed adjustments (reversals included), advance by advance
    in seq order; the order may belong to another dealer and is not changed.
    """
    a, adj = t["advance_payments"], t["advance_payment_adjustments"]
    reqs = B.requests_of(raw, "advance.adjust")
    order, amount, payment = C.whole("order_id"), C.decimal2("adjusted_amount", 12), C.whole("payment_id")
    r = (
        reqs.withColumn("order_id", order.value)
        .withColumn("_adj", amount.value)
        .withColumn("payment_id", payment.value)
        .join(a.select(F.col("id").alias("_adv_key"), F.col("amount").alias("_limit")),
              F.col("target_id") == F.col("_adv_key"), "left")
        .join(t["dealer_orders"].select(F.col("id").alias("_order_key")), F.col("order_id") == F.col("_order_key"), "left")
        .join(t["payments"].select(F.col("id").alias("_pay_key")), F.col("payment_id") == F.col("_pay_key"), "left")
        .join(signed_totals(adj), F.col("target_id") == F.col("_st_adv"), "left")
        .withColumn("_total0", F.coalesce(F.col("_signed"), F.lit(0)).cast("decimal(22,2)"))
    )
    checks = [
        (~F.col("valid"), "invalid_payload"),
        (C.any_bad(order, amount, payment), "unreadable_field"),
        (F.col("_adv_key").isNull(), "unknown_advance"),
        (F.col("order_id").isNull(), "missing:order_id"),
        (F.col("_order_key").isNull(), "unknown_order"),
        (F.col("payment_id").isNotNull() & F.col("_pay_key").isNull(), "unknown_payment"),
        (F.col("_adj").isNull() | (F.col("_adj") == 0), "missing:adjusted_amount"),
    ]
    r = r.withColumn("_pre", C.first_reason(checks))
    cand = r.where(F.col("_pre").isNull()).select("request_id", "seq", "target_id", "_adj", "_limit", "_total0")
    folded = B.materialize(
        fold_by_key(cand, ["target_id"], ["seq"], lambda row: row["_total0"], _adjust_step, _ADJ_FOLD)
    )
    r = r.join(folded, "request_id", "left").withColumn(
        "reason", F.coalesce(F.col("_pre"), F.when(~F.col("_ok"), F.lit("exceeds_advance")))
    ).withColumn("outcome", B.outcome_of(F.col("reason")))
    # The advance's signed total as each request leaves it: the snapshot total plus
    # the adjustments accepted up to and including that request.
    so_far = Window.partitionBy("target_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    r = r.withColumn(
        "_accepted_so_far", F.sum(F.when(F.col("outcome") == "accepted", F.col("_adj"))).over(so_far)
    )
    acc = B.with_new_ids(r.where(F.col("outcome") == "accepted"), adj)
    new_rows = acc.select(
        "id", F.col("target_id").alias("advance_payment_id"), "order_id", "payment_id",
        F.col("_adj").alias("adjusted_amount"), ts_lit(now).alias("adjustment_date"), ts_lit(now).alias("created_at"),
    ).select(*[F.col(c).cast(adj.schema[c].dataType) for c in adj.columns])
    outcome = r.join(acc.select("request_id", "id"), "request_id", "left").select(
        "request_id", "seq", "outcome", "id",
        F.col("target_id").alias("advance_payment_id"),
        F.col("_adj").alias("adjusted_amount"),
        F.when(F.col("_adv_key").isNotNull(), F.col("_total0") + F.coalesce(F.col("_accepted_so_far"), F.lit(0)))
        .cast("decimal(22,2)")
        .alias("signed_total"),
    )
    return B.ChangeBatch(outcome, {"advance_payment_adjustments": B.upserted(adj, new_rows)}, B.rejects(r))


def refused_adjustments(t: dict[str, DataFrame], raw: DataFrame, now: datetime) -> DataFrame:
    """Adjustment requests refused only for lack of money, each with the adjustments that had used up the advance.

    Those are the stored ones and the ones accepted earlier in the log,
    reversals included. A request against an advance without any gives one row
    with NULLs.
    """
    batch = apply_advances(t, raw, now)
    outcome = B.materialize(batch.outcome)
    columns = ["id", "advance_payment_id", "order_id", "adjusted_amount", "adjustment_date"]
    posted = batch.tables["advance_payment_adjustments"].upserts.select(*columns).join(
        outcome.where("outcome = 'accepted'").select("id", F.col("seq").alias("_since")), "id")
    stored = t["advance_payment_adjustments"].select(*columns, F.lit(None).cast("long").alias("_since"))
    standing = stored.unionByName(posted).withColumnsRenamed({"id": "adjustment_id", "advance_payment_id": "_advance"})
    refused = (
        outcome.join(batch.rejected.where("reason = 'exceeds_advance'").select("request_id"), "request_id", "left_semi")
        .join(t["advance_payments"].select(F.col("id").alias("advance_payment_id"), F.col("amount").alias("_limit")), "advance_payment_id")
        .select("request_id", "seq", "advance_payment_id", F.col("adjusted_amount").cast("decimal(12,2)").alias("requested"),
                (F.col("_limit") - F.col("signed_total")).cast("decimal(23,2)").alias("available")))
    owners = t["dealer_orders"].select(F.col("id").alias("_order"), "dealer_id").join(
        t["dealers"].select(F.col("id").alias("dealer_id"), "dealer_name"), "dealer_id").select("_order", "dealer_name")
    earlier = F.col("_since").isNull() | (F.col("_since") < F.col("seq"))
    return (
        refused.join(standing, (F.col("advance_payment_id") == F.col("_advance")) & earlier, "left")
        .join(owners, F.col("order_id") == F.col("_order"), "left")
        .select("request_id", "advance_payment_id", "requested", "available", "adjustment_id", "order_id", "adjusted_amount",
                "adjustment_date", "dealer_name"))


def reverse_adjustments(t: dict[str, DataFrame], raw: DataFrame) -> B.ChangeBatch:
    """Remove adjustments only where the adjustment belongs to the named advance."""
    adj = t["advance_payment_adjustments"]
    reqs = B.requests_of(raw, "advance.adjustment.delete")
    aid = C.whole("adjustment_id")
    r = reqs.withColumn("adjustment_id", aid.value)
    pairs = adj.select(F.col("id").alias("_adj_key"), F.col("advance_payment_id").alias("_adj_adv"))
    first = r.groupBy(F.col("adjustment_id").alias("_fa"), F.col("target_id").alias("_ft")).agg(
        F.min("seq").alias("_first")
    )
    r = r.join(pairs, (F.col("adjustment_id") == F.col("_adj_key")) & (F.col("target_id") == F.col("_adj_adv")), "left")
    r = r.join(first, F.col("adjustment_id").eqNullSafe(F.col("_fa")) & F.col("target_id").eqNullSafe(F.col("_ft")), "left")
    bad = ~F.col("valid") | aid.bad | F.col("adjustment_id").isNull()
    r = r.withColumn(
        "outcome",
        F.when(bad, F.lit("rejected"))
        .when(F.col("_adj_key").isNotNull() & (F.col("seq") == F.col("_first")), F.lit("deleted"))
        .otherwise(F.lit("unchanged")),
    ).withColumn("reason", F.when(bad, F.lit("missing:adjustment_id")))
    removed = r.where(F.col("outcome") == "deleted").select(F.col("adjustment_id").alias("id"))
    outcome = r.select(
        "request_id", "seq", "outcome", F.col("target_id").alias("advance_payment_id"), "adjustment_id"
    )
    return B.ChangeBatch(
        outcome, {"advance_payment_adjustments": B.removed(adj, removed)}, B.rejects(r)
    )


def void_advances(t: dict[str, DataFrame], raw: DataFrame) -> B.ChangeBatch:
    """Delete advances that have no adjustments; refuse the rest."""
    a, adj = t["advance_payments"], t["advance_payment_adjustments"]
    reqs = B.requests_of(raw, "advance.delete")
    first = reqs.groupBy(F.col("target_id").alias("_t")).agg(F.min("seq").alias("_first"))
    adjusted = adj.select(F.col("advance_payment_id").alias("_adjusted")).distinct()
    r = (
        reqs.join(first, F.col("target_id") == F.col("_t"), "left")
        .join(a.select(F.col("id").alias("_adv_key")), F.col("target_id") == F.col("_adv_key"), "left")
        .join(adjusted, F.col("target_id") == F.col("_adjusted"), "left")
    )
    r = r.withColumn(
        "outcome",
        F.when(F.col("_adjusted").isNotNull(), F.lit("rejected"))
        .when(F.col("_adv_key").isNotNull() & (F.col("seq") == F.col("_first")), F.lit("deleted"))
        .otherwise(F.lit("unchanged")),
    ).withColumn("reason", F.when(F.col("outcome") == "rejected", F.lit("has_adjustments")))
    removed = r.where(F.col("outcome") == "deleted").select(F.col("target_id").alias("id"))
    outcome = r.select("request_id", "seq", "outcome", F.col("target_id").alias("advance_payment_id"))
    return B.ChangeBatch(outcome, {"advance_payments": B.removed(a, removed)}, B.rejects(r))


def advance_exceptions(t: dict[str, DataFrame]) -> DataFrame:
    """Advances that are over-adjusted, left negative, or set against another dealer's orders."""
    a, adj = t["advance_payments"], t["advance_payment_adjustments"]
    owners = t["dealer_orders"].select(F.col("id").alias("_order_key"), F.col("dealer_id").alias("_order_dealer"))
    adv = a.select(F.col("id").alias("_adv_key"), F.col("dealer_id").alias("_adv_dealer"))
    per = (
        adj.join(adv, adj.advance_payment_id == F.col("_adv_key"), "left")
        .join(owners, adj.order_id == F.col("_order_key"), "left")
        .groupBy("advance_payment_id")
        .agg(
            F.sum("adjusted_amount").cast("decimal(22,2)").alias("signed"),
            F.sum(F.when(F.col("adjusted_amount") > 0, F.col("adjusted_amount")).otherwise(F.lit(0)))
            .cast("decimal(22,2)")
            .alias("positive"),
            F.count(F.lit(1)).alias("adjustments"),
            F.max(
                F.col("_order_dealer").isNotNull() & ~F.col("_order_dealer").eqNullSafe(F.col("_adv_dealer"))
            ).alias("_cross"),
        )
    )
    j = per.join(a, per.advance_payment_id == a.id, "inner")
    rules = F.array(
        F.when(F.col("signed") > F.col("amount"), F.lit("over_adjusted")),
        F.when(F.col("amount") - F.col("positive") < 0, F.lit("negative_balance")),
        F.when(F.col("_cross"), F.lit("cross_dealer")),
    )
    return j.select(
        "advance_payment_id", F.explode(F.filter(rules, lambda x: x.isNotNull())).alias("rule"),
        "dealer_id", "amount", "signed", "positive", F.col("adjustments").cast("bigint"),
    )
