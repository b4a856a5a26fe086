"""Master-data change batches: new dealers, products, employees and carriers, and deletes.

New rows are validated independently of each other; only their ids depend on
the order of acceptance (max existing id + 1, + 2, ... in seq order).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashcycle.functions import batch as B
from cashcycle.functions.rules import ts_lit
from cashcycle.sources import changes as C
from cashcycle.sources import schemas

# For each master: request kind, the fields a request must carry, and the
# fields it may carry; everything else takes the master's default.
_MASTERS = {
    "dealers": ("dealer.create", ["dealer_name", "phone", "address"], ["dealer_code", "district", "state"]),
    "products": ("product.create", ["name"], ["product_code", "category", "unit", "hsn"]),
    "employees": ("employee.create", ["name", "mobile", "designation"], ["emp_code", "region_district", "zm_name"]),
    "transport": ("transport.create", ["transport_name", "contact_person", "mobile"], []),
}


def _validated(raw: DataFrame, table: str, extra_checks=()) -> DataFrame:
    kind, required, optional = _MASTERS[table]
    reqs = B.requests_of(raw, kind)
    lengths = schemas.text_lengths(table)
    checks = [(~F.col("valid"), "invalid_payload")]
    checks += list(extra_checks)
    checks += [(C.text(f).isNull(), f"missing:{f}") for f in required]
    checks += [
        (B.longer_than(C.text(f), lengths[f]), f"too_long:{f}") for f in required + optional if f in lengths
    ]
    typed = reqs.withColumn("reason", C.first_reason(checks))
    return typed.withColumn("outcome", B.outcome_of(F.col("reason")))


def _ingest(raw: DataFrame, t: dict[str, DataFrame], table: str, new_row: dict, out_cols: list[str], extra_checks=()):
    typed = _validated(raw, table, extra_checks)
    accepted = B.with_new_ids(typed.where(F.col("outcome") == "accepted"), t[table])
    rows = accepted.select("request_id", "id", *[v.alias(k) for k, v in new_row.items()])
    new_table_rows = rows.select(*[F.col(c).cast(t[table].schema[c].dataType) for c in t[table].columns])
    outcome = typed.join(rows, "request_id", "left").select(
        "request_id", "seq", "outcome", *[F.col(c) for c in ["id"] + out_cols]
    )
    return B.ChangeBatch(
        outcome=outcome,
        tables={table: B.upserted(t[table], new_table_rows)},
        rejected=B.rejects(typed),
    )


def ingest_dealers(t: dict[str, DataFrame], raw: DataFrame, now: datetime) -> B.ChangeBatch:
    """Append valid new dealers with the master's defaults; no duplicate check."""
    row = {
        "dealer_code": C.text("dealer_code"),
        "dealer_name": C.text("dealer_name"),
        "party_type": F.when(C.text("party_type") == "NON_PACS", F.lit("NON_PACS")).otherwise(F.lit("PACS")),
        "phone": C.text("phone"),
        "address": C.text("address"),
        "district": C.text("district"),
        "state": C.text("state"),
        "credit_limit": F.lit(0).cast("decimal(12,2)"),
        "active_flag": F.lit("Y"),
        "total_selling_bags": F.lit(0),
    }
    return _ingest(raw, t, "dealers", row, ["dealer_name", "party_type", "phone", "credit_limit", "active_flag"])


def ingest_products(t: dict[str, DataFrame], raw: DataFrame, now: datetime) -> B.ChangeBatch:
    """Append valid new products; a rate of 0 or below is accepted."""
    rate = C.decimal2("rate")
    row = {
        "product_code": C.text("product_code"),
        "name": C.text("name"),
        "category": C.text("category"),
        "unit": C.text("unit"),
        "hsn": C.text("hsn"),
        "mrp": F.lit(0).cast("decimal(10,2)"),
        "rate": rate.value,
        "gst": F.lit(0).cast("decimal(5,2)"),
        "active_qty": F.lit(0),
        "active_flag": F.lit("Y"),
    }
    checks = [(rate.bad, "unreadable:rate"), (C.text("rate").isNull(), "missing:rate")]
    return _ingest(raw, t, "products", row, ["name", "rate", "category", "active_flag"], checks)


def ingest_employees(t: dict[str, DataFrame], raw: DataFrame, now: datetime) -> B.ChangeBatch:
    """Append valid new employees, stamped with the batch time."""
    row = {
        "emp_code": C.text("emp_code"),
        "name": C.text("name"),
        "mobile": C.text("mobile"),
        "designation": C.text("designation"),
        "region_district": C.text("region_district"),
        "zm_name": C.text("zm_name"),
        "active_flag": F.lit("Y"),
        "created_at": ts_lit(now),
    }
    return _ingest(raw, t, "employees", row, ["name", "mobile", "designation", "zm_name", "created_at"])


def ingest_transport(t: dict[str, DataFrame], raw: DataFrame, now: datetime) -> B.ChangeBatch:
    """Append valid new carriers; a name equal to an existing carrier's is accepted."""
    row = {
        "transport_name": C.text("transport_name"),
        "contact_person": C.text("contact_person"),
        "mobile": C.text("mobile"),
        "created_at": ts_lit(now),
    }
    return _ingest(raw, t, "transport", row, ["transport_name", "contact_person", "mobile", "created_at"])


# ------------------------------------------------------------------- deletes

_DELETE_KINDS = {
    "dealer.delete": "dealers",
    "product.delete": "products",
    "employee.delete": "employees",
    "transport.delete": "transport",
}


def _in_use(t: dict[str, DataFrame]) -> DataFrame:
    """(table, id) pairs that orders or advances still name."""
    o = t["dealer_orders"]
    used = [
        o.select(F.lit("dealers").alias("_u_tbl"), F.col("dealer_id").alias("_used")),
        t["advance_payments"].select(F.lit("dealers").alias("_u_tbl"), F.col("dealer_id").alias("_used")),
        o.select(F.lit("products").alias("_u_tbl"), F.col("product_id").alias("_used")),
        o.select(F.lit("employees").alias("_u_tbl"), F.col("employee_id").alias("_used")),
    ]
    out = used[0]
    for u in used[1:]:
        out = out.unionByName(u)
    return out.where(F.col("_used").isNotNull()).distinct()


def delete_masters(t: dict[str, DataFrame], raw: DataFrame) -> B.ChangeBatch:
    """Delete masters no order or advance still uses; carriers can always go."""
    reqs = B.requests_of(raw, *_DELETE_KINDS).withColumn(
        "_tbl", F.create_map(*[x for k, v in _DELETE_KINDS.items() for x in (F.lit(k), F.lit(v))])[F.col("kind")]
    )
    existing = None
    for name in _DELETE_KINDS.values():
        ids = t[name].select(F.lit(name).alias("_e_tbl"), F.col("id").alias("_e_id"))
        existing = ids if existing is None else existing.unionByName(ids)
    used = _in_use(t)
    first = reqs.groupBy("_tbl", "target_id").agg(F.min("seq").alias("_first_seq"))
    r = (
        reqs.join(used, (F.col("_tbl") == F.col("_u_tbl")) & (F.col("target_id") == F.col("_used")), "left")
        .join(existing, (F.col("_tbl") == F.col("_e_tbl")) & (F.col("target_id") == F.col("_e_id")), "left")
        .join(first, ["_tbl", "target_id"], "left")
    )
    outcome = (
        F.when(F.col("_used").isNotNull(), F.lit("rejected"))
        .when(F.col("_e_id").isNotNull() & (F.col("seq") == F.col("_first_seq")), F.lit("deleted"))
        .otherwise(F.lit("unchanged"))
    )
    r = r.withColumn("outcome", outcome).withColumn(
        "reason", F.when(F.col("outcome") == "rejected", F.lit("in_use"))
    )
    deleted = r.where(F.col("outcome") == "deleted").select("_tbl", F.col("target_id").alias("id"))
    tables = {
        name: B.removed(t[name], deleted.where(F.col("_tbl") == name)) for name in _DELETE_KINDS.values()
    }
    return B.ChangeBatch(
        outcome=r.select("request_id", "seq", "outcome", "kind", "target_id"),
        tables=tables,
        rejected=B.rejects(r),
    )
