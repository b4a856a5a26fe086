"""Apply a whole intake log to a snapshot in seq order, all kinds together: new tables and a quarantine.

A request depends on earlier ones through the orders and advances that both
touch. These are linked into a graph; each connected part is a group, whose
requests are applied one after another to its own rows, and groups run side by
side. What groups share is settled around them:

- Bookings and received advances depend on masters only, so they are checked
  and numbered first.
- A request sees the masters that exist at its seq. Whether a master can be
  deleted depends on the orders and advances that name it, and later requests on
  the deletion.
- New child rows are numbered in seq order over all groups, and later requests
  may name them.

The last two are assumed before the groups run and compared with what comes
out. Where they differ, the groups that this concerns run again. The earliest
wrong assumption is right the next time, so this ends.

Only the rows that some request can reach take part in this. They are taken from
the snapshot once, whatever number of runs follows.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cashcycle.functions import batch as B
from cashcycle.functions.checkpoints import materialize
from cashcycle.functions.components import connected_components
from cashcycle.functions.fold import fold_by_key
from cashcycle.functions.numbering import number_rows
from cashcycle.operators import advances, in_turn, masters, order_changes
from cashcycle.sources import changes as C
from cashcycle.sources import schemas

MASTER_CREATES = {
    "dealer.create": ("dealers", masters.ingest_dealers),
    "product.create": ("products", masters.ingest_products),
    "employee.create": ("employees", masters.ingest_employees),
    "transport.create": ("transport", masters.ingest_transport),
}
MASTER_DELETES = {"dealer.delete": "dealers", "product.delete": "products", "employee.delete": "employees", "transport.delete": "transport"}
CHILDREN = {"dispatch": "dispatch", "delivery": "delivery_proof", "payment": "payments", "ledger": "payments", "advance": "advance_payment_adjustments"}

_WHOLE = ("order_id", "dispatch_qty", "delivered_qty", "qty", "product_id", "employee_id", "dealer_id", "payment_id", "adjustment_id")
_TIMES = ("order_date", "dispatch_date", "date", "payment_date")
_DAYS = ("credit_due_date", "recovery_due_date", "delivery_date")
ROW_JSON = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
ANSWER = "request_id string, outcome string, reason string, books string"
_GROUP = f"component string, {ANSWER}"
BOOKS = T.StructType([
    T.StructField("rows", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
    T.StructField("gone", T.MapType(T.StringType(), T.ArrayType(T.LongType()))),
    *(T.StructField(name, T.ArrayType(T.ArrayType(T.StringType()))) for name in ("spans", "added"))])


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def _replaced(field: str, value: Column) -> Column:
    """The fields of a request with one of them given another value, if it is there."""
    return F.transform_values("fields", lambda name, old: F.when(name == field, value).otherwise(old))


def typed_fields() -> Column:
    """All fields of a request by their types, as JSON, with the names of those that cannot be read."""
    fields = {name: C.whole(name) for name in _WHOLE} | {name: C.decimal2(name) for name in ("amount", "rate", "paid_amount")}
    fields |= {"advance_amount": C.decimal2("amount", 12), "adjusted_amount": C.decimal2("adjusted_amount", 12)}
    fields |= {name: C.timestamp(name) for name in _TIMES} | {name: C.day(name) for name in _DAYS}
    unreadable = F.filter(F.array(*(F.when(f.bad, F.lit(name)) for name, f in fields.items())), lambda x: x.isNotNull())
    known = [F.col(c).isNotNull().alias(c) for c in ("dealer_known", "product_known")]
    return F.to_json(F.struct(*(f.value.alias(name) for name, f in fields.items()), unreadable.alias("unreadable"), *known), ROW_JSON)


def _alive(requests: DataFrame, t: dict[str, DataFrame], changed: DataFrame) -> DataFrame:
    """Requests whose fields name only masters that exist at their seq; others name -1 instead, or no dealer.

    ``changed`` (master, id, since, until) holds the masters that the log adds or removes.
    """
    limited = requests.where(F.col("kind").isin("order.create", "order.update", "advance.create"))
    fields = F.col("fields")
    for column, master in (("dealer_id", "dealers"), ("product_id", "products"), ("employee_id", "employees")):
        own = changed.where(F.col("master") == master).select(F.col("id").alias("_id"), "since", "until")
        limited = limited.join(own, C.whole(column).value == F.col("_id"), "left")
        absent = F.col("_id").isNotNull() & ((F.col("seq") < F.col("since")) | (F.col("seq") > F.col("until")))
        limited = limited.withColumn("fields", F.when(absent, _replaced(column, F.lit("-1"))).otherwise(fields)).drop("_id", "since", "until")
    d = t["dealers"]
    code = F.lower(F.trim("dealer_code"))
    keys = F.array(F.col("id").cast("string"), F.concat(F.lit("deal"), "id"), F.when(code != "", code))
    named = d.select("id", F.explode(F.array_distinct(F.filter(keys, lambda x: x.isNotNull()))).alias("_key")).join(
        changed.where("master = 'dealers'").select("id", "since", "until"), "id", "left")
    token = F.lower(C.text("dealer"))
    booked = limited.where("kind = 'order.create'").select("request_id", "seq", token.alias("_token"))
    exists = F.col("since").isNull() | F.col("seq").between(F.col("since"), F.col("until"))
    dealer = booked.join(named, (F.col("_token") == F.col("_key")) & exists).groupBy("request_id").agg(F.min("id").alias("_dealer"))
    exact = _replaced("dealer", F.concat(F.lit("deal"), "_dealer"))
    limited = limited.join(dealer, "request_id", "left").withColumn(
        "fields", F.when(F.col("kind") == "order.create", exact).otherwise(fields)).drop("_dealer")
    return limited.unionByName(requests.where(~F.col("kind").isin("order.create", "order.update", "advance.create")))


def _created(op, t: dict[str, DataFrame], requests: DataFrame, now: datetime, kind: str, table: str) -> tuple[DataFrame, DataFrame]:
    """(accepted requests with their id and row, all answers) of bookings or received advances."""
    batch = op(t, requests, now)
    outcome = materialize(batch.outcome.select("request_id", "seq", "outcome", "id"))
    rows = batch.tables[table].upserts.select("id", F.to_json(F.struct("*"), ROW_JSON).alias("row"))
    accepted = outcome.where("outcome = 'accepted'").join(rows, "id").select("request_id", "seq", F.lit(kind).alias("kind"), "id", "row")
    refused = batch.rejected.select("request_id", F.lit("rejected").alias("outcome"), "reason")
    return materialize(accepted), materialize(refused)


def _within_reach(t: dict[str, DataFrame], requests: DataFrame) -> dict[str, DataFrame]:
    """The rows of orders and advances that requests can touch, with all that belongs to these, whatever earlier requests do."""
    asked = materialize(requests.where(F.col("kind").isin(*in_turn.KINDS)).select(
        "kind", F.col("target_id").alias("id"), C.whole("order_id").value.alias("order_id"), C.whole("payment_id").value.alias("payment_id")))
    of_kind = lambda *kinds: asked.where(F.col("kind").isin(*kinds)).select("id")
    deleted = of_kind("order.delete")
    parents = {
        "dispatch": of_kind("dispatch.update", "dispatch.delete"), "delivery_proof": of_kind("delivery.update", "delivery.delete"),
        "payments": of_kind("payment.update", "payment.delete", "ledger.payment.update").unionByName(asked.select(F.col("payment_id").alias("id")))}
    orders = [of_kind("order.update", "ledger.order.update", "order.delete"), asked.select(F.col("order_id").alias("id"))]
    orders += [t[name].select("id", "order_id").join(ids, "id", "left_semi").select(F.col("order_id").alias("id")) for name, ids in parents.items()]
    orders = materialize(union_all(orders).where("id IS NOT NULL").distinct())
    near = {"dealer_orders": t["dealer_orders"].join(orders, "id", "left_semi")}
    near |= {name: t[name].join(orders.withColumnRenamed("id", "order_id"), "order_id", "left_semi").select(*t[name].columns) for name in parents}
    near = {name: materialize(df.select(*t[name].columns)) for name, df in near.items()}

    lost = near["payments"].join(deleted.withColumnRenamed("id", "order_id"), "order_id", "left_semi").select("id").unionByName(of_kind("payment.delete"))
    uses = t["advance_payment_adjustments"]
    advances_ = [asked.where(F.col("kind").startswith("advance.")).select("id")]
    advances_ += [uses.join(ids.withColumnRenamed("id", column), column, "left_semi").select(F.col("advance_payment_id").alias("id"))
                  for column, ids in (("order_id", deleted), ("payment_id", lost))]
    advances_ = materialize(union_all(advances_).where("id IS NOT NULL").distinct())
    for name, column in (("advance_payments", "id"), ("advance_payment_adjustments", "advance_payment_id")):
        near[name] = materialize(t[name].join(advances_.withColumnRenamed("id", column), column, "left_semi").select(*t[name].columns))
    return near


def _masters_named(t: dict[str, DataFrame]) -> DataFrame:
    """(master, id, n): how many orders and advances name each dealer, product and rep."""
    named = [t["dealer_orders"].select(F.lit(m).alias("master"), F.col(c).alias("id")) for c, m in in_turn.MASTERS.items()]
    named.append(t["advance_payments"].select(F.lit("dealers").alias("master"), F.col("dealer_id").alias("id")))
    return union_all(named).groupBy("master", "id").agg(F.count(F.lit(1)).alias("n"))


@dataclass(frozen=True)
class _Run:
    """Requests with checked bookings and advances, what the groups were given, as a digest of each, and what came out of them."""

    checked: tuple[DataFrame, ...]
    digests: DataFrame
    folded: DataFrame


def _run_groups(t: dict[str, DataFrame], near: dict[str, DataFrame], requests: DataFrame, changed: DataFrame, numbered: DataFrame, now: datetime,
                last: _Run | None, same_masters: bool) -> tuple[DataFrame, DataFrame, _Run]:
    """(answers, books, run): an answer per request, and what has changed per group.

    Groups that are given the same as in the ``last`` run keep what came out of
    them there, and with the ``same_masters`` bookings and advances stay as they are.
    """
    if same_masters:
        checked = last.checked
    else:
        live = materialize(_alive(requests, t, changed))
        checked = (live, *_created(order_changes.book_orders, t, live, now, "order.create", "dealer_orders"),
                   *_created(advances.post_advances, t, live, now, "advance.create", "advance_payments"))
    live, booked, no_booking, received, no_advance = checked

    # The rows that requests name, under the ids that new ones have until they are numbered.
    parents = union_all([near[name].select(F.lit(name).alias("_table"), F.col("id").alias("_id"), F.col("id").alias("_place"), F.col("order_id").alias("_order"))
                      for name in ("dispatch", "delivery_proof", "payments")] + [numbered.select("_table", "_id", "_place", "_order")])
    kinds = F.create_map(*(F.lit(x) for item in CHILDREN.items() for x in item))
    child = F.when(~F.col("kind").isin("ledger.order.update") & ~F.col("kind").startswith("advance."), kinds[F.substring_index("kind", ".", 1)])
    rest = live.where(F.col("kind").isin(*in_turn.KINDS) & ~F.col("kind").isin("order.create", "advance.create"))
    named = rest.join(parents, (child == F.col("_table")) & (F.col("target_id") == F.col("_id")), "left").withColumn(
        "target", F.coalesce("_place", "target_id")).drop("_table", "_id", "_place")
    for field, table in (("payment_id", "payments"), ("adjustment_id", "advance_payment_adjustments")):
        new = parents.where(F.col("_table") == table).select(F.col("_id"), F.col("_place"), F.col("_order").alias(f"_{field}"))
        named = named.join(new, C.whole(field).value == F.col("_id"), "left").withColumn(
            "fields", F.when(F.col("_place") < 0, _replaced(field, F.col("_place").cast("string"))).otherwise(F.col("fields"))).drop("_id", "_place")
    named = named.join(t["dealers"].select(F.col("id").alias("dealer_known")), C.whole("dealer_id").value == F.col("dealer_known"), "left").join(
        t["products"].select(F.col("id").alias("product_known")), C.whole("product_id").value == F.col("product_known"), "left")
    named = materialize(named)

    order, advance = (lambda c: F.concat(F.lit("o"), c)), (lambda c: F.concat(F.lit("a"), c))
    on_advance = F.col("kind").startswith("advance.")
    own = F.when(on_advance, advance(F.col("target"))).when(F.col("kind").isin("order.update", "ledger.order.update", "order.delete"), order(F.col("target")))
    nodes = F.filter(F.array(own, order(F.col("_order")), order(C.whole("order_id").value), order(F.col("_payment_id"))), lambda x: x.isNotNull())
    met = materialize(named.select("request_id", "seq", "kind", "target", nodes.alias("nodes")))
    links = met.where("size(nodes) > 0").select(F.get("nodes", F.lit(0)).alias("a"), F.explode("nodes").alias("b"))
    uses = near["advance_payment_adjustments"].select("order_id", "payment_id", "advance_payment_id")
    for kind, column in (("order.delete", "order_id"), ("payment.delete", "payment_id")):
        links = links.unionByName(met.where((F.col("kind") == kind) & (F.size("nodes") > 0)).join(uses, F.col("target") == F.col(column)).select(
            F.get("nodes", F.lit(0)).alias("a"), advance(F.col("advance_payment_id")).alias("b")))
    paid = near["payments"].select(F.col("id").alias("payment_id"), F.col("order_id").alias("_payer"))
    deleted = met.where("kind = 'order.delete'").select(F.col("target").alias("_payer"))
    links = links.unionByName(uses.join(paid.join(deleted, "_payer", "left_semi"), "payment_id").select(
        order(F.col("_payer")).alias("a"), advance(F.col("advance_payment_id")).alias("b")))
    groups = materialize(connected_components(materialize(links)))

    alone = F.coalesce(F.col("component"), F.concat(F.lit("r"), "request_id"))
    place = met.join(groups, F.get("nodes", F.lit(0)) == F.col("node"), "left").select("request_id", alone.alias("component"))
    asked = named.join(place, "request_id").select("component", "seq", "kind", "request_id", "target", typed_fields().alias("typed"), F.to_json("fields").alias("texts"))
    new = [df.join(groups, node(F.col("id")) == F.col("node"), "left").select(
        alone.alias("component"), "seq", "kind", "request_id", "row") for df, node in ((booked, order), (received, advance))]
    events = materialize(union_all([asked, *new]))
    given = events.select("component", F.xxhash64(*events.columns).alias("x")).unionByName(groups.select("component", F.xxhash64("node").alias("x")))
    digests = materialize(given.groupBy("component").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("x")))
    if last is not None:
        again = materialize(digests.join(last.digests, ["component", "n", "x"], "left_anti").select("component"))
        same = digests.join(again, "component", "left_anti").select("component")
        events, groups = (df.join(again, "component", "left_semi") for df in (events, groups))

    keyed = lambda df, node: df.join(groups.withColumnRenamed("node", "_node"), node == F.col("_node")).drop("_node")
    stored = lambda name, node: keyed(near[name].select(F.struct("*").alias("_r")), node).select(
        "component", F.lit(-1).cast("long").alias("seq"), F.lit(name).alias("kind"), F.to_json("_r", ROW_JSON).alias("row"))
    states = [stored("dealer_orders", order(F.col("_r.id"))), stored("advance_payments", advance(F.col("_r.id"))),
              stored("advance_payment_adjustments", advance(F.col("_r.advance_payment_id")))]
    states += [stored(name, order(F.col("_r.order_id"))) for name in ("dispatch", "delivery_proof", "payments")]
    ends = (digests if last is None else again).select("component", F.lit(2 ** 62).alias("seq"), F.lit(in_turn.END).alias("kind"))
    stream = union_all([events, *states, ends]).withColumn("now", F.lit(now.strftime("%Y-%m-%dT%H:%M:%S.%f")))
    schema = T.StructType.fromDDL(_GROUP)
    folded = materialize(fold_by_key(stream, ["component"], ["seq"], in_turn.open_books, in_turn.take_turn, schema).where("outcome IS NOT NULL OR books IS NOT NULL"))
    if last is not None:
        folded = materialize(folded.unionByName(last.folded.join(same, "component", "left_semi")))
    answers = union_all([folded.where("outcome IS NOT NULL").drop("component", "books"), no_booking, no_advance])
    return answers, folded.where("books IS NOT NULL").select(F.from_json("books", BOOKS).alias("b")), _Run(checked, digests, folded)


def _number(highest: dict[str, int], books: DataFrame) -> DataFrame:
    """(_table, _id, _place, _order) of all rows that the log adds: ids go on from the snapshot's ``highest``, in seq order."""
    added = materialize(books.select(F.explode("b.added").alias("x")).select(
        F.col("x")[0].alias("_table"), F.col("x")[1].cast("long").alias("_place"), F.col("x")[2].cast("long").alias("_order")))
    found = []
    for name, top in highest.items():
        found.append(number_rows(added.where(F.col("_table") == name), [F.col("_place").desc()], "_id", start=top + 1))
    return materialize(union_all(found).select("_table", "_id", "_place", "_order"))


def apply_in_turn(t: dict[str, DataFrame], raw: DataFrame, now: datetime) -> B.ChangeBatch:
    """All requests applied to the snapshot one after another: an outcome per request, the ten tables, the quarantine."""
    spark = raw.sparkSession
    B.ensure_checkpoint_dir(spark)
    parsed = materialize(C.parse_change_requests(raw))
    t = {name: t[name] for name in schemas.BUSINESS_TABLES}
    answers, changed, base = [], [], dict(t)
    for kind, (table, op) in MASTER_CREATES.items():
        res = op(t, parsed, now)
        outcome = materialize(res.outcome.select("request_id", "seq", "outcome", "id"))
        answers += [outcome.where("outcome = 'accepted'").select("request_id", "outcome"), res.rejected.select("request_id", F.lit("rejected").alias("outcome"), "reason")]
        changed.append(outcome.where("outcome = 'accepted'").select(F.lit(table).alias("master"), "id", F.col("seq").alias("since")))
        t[table] = t[table].unionByName(materialize(res.tables[table].upserts))
    added = union_all(changed)
    table_of = F.create_map(*(F.lit(x) for item in MASTER_DELETES.items() for x in item))[F.col("kind")]
    deletes = materialize(parsed.where(F.col("kind").isin(*MASTER_DELETES)).select("request_id", "seq", table_of.alias("master"), F.col("target_id").alias("id")))
    exists = union_all([t[name].select(F.lit(name).alias("master"), "id") for name in MASTER_DELETES.values()]).join(added, ["master", "id"], "left")
    deletes = materialize(deletes.join(exists.withColumn("_exists", F.lit(True)), ["master", "id"], "left"))
    there = F.col("_exists").isNotNull() & (F.coalesce("since", F.lit(-1)) < F.col("seq"))

    near = _within_reach(t, parsed)
    highest = {name: t[name].agg(F.coalesce(F.max("id"), F.lit(0))).first()[0] for name in dict.fromkeys(CHILDREN.values())}
    used = materialize(_masters_named(t))
    far = materialize(used.join(_masters_named(near).withColumnRenamed("n", "_near"), ["master", "id"], "left").where(
        F.col("n") > F.coalesce("_near", F.lit(0))).select("master", "id"))  # named by rows out of reach
    removed = deletes.where(there).join(used, ["master", "id"], "left_anti").groupBy("master", "id").agg(F.min("seq").alias("until"))
    removed, numbered, run, same_masters = materialize(removed), None, None, False
    empty = spark.createDataFrame([], "_table string, _id long, _place long, _order long")
    while True:
        lives = added.join(removed, ["master", "id"], "full").select(
            "master", "id", F.coalesce("since", F.lit(-1)).alias("since"), F.coalesce("until", F.lit(2 ** 62)).alias("until"))
        found, books, run = _run_groups(t, near, parsed, materialize(lives), empty if numbered is None else numbered, now, run, same_masters)
        books = materialize(books)
        rows = {name: books.select(F.explode(F.col("b.rows")[name]).alias("r")).select(F.from_json("r", t[name].schema, ROW_JSON).alias("r")).select("r.*")
                for name in in_turn.TABLES}
        gone = {name: books.select(F.explode(F.col("b.gone")[name]).alias("id")) for name in in_turn.TABLES}
        spans = books.select(F.explode("b.spans").alias("s")).select(
            F.col("s")[0].alias("master"), F.col("s")[1].cast("long").alias("id"), F.col("s")[2].cast("long").alias("from"), F.col("s")[3].cast("long").alias("to"))
        touched = {name: rows[name].select("id").unionByName(gone[name]) for name in ("dealer_orders", "advance_payments")}
        still = {name: near[name].join(ids, "id", "left_anti") for name, ids in touched.items()}
        fixed = far.unionByName(_masters_named(still).select("master", "id"))
        named = spans.unionByName(fixed.select("master", "id", F.lit(-2).alias("from"), F.lit(2 ** 62).alias("to"))).withColumnsRenamed({"master": "_m", "id": "_i"})
        busy = deletes.join(named, (F.col("master") == F.col("_m")) & (F.col("id") == F.col("_i")) & (F.col("from") < F.col("seq")) & (F.col("to") > F.col("seq")), "left_semi").select("request_id").withColumn("_busy", F.lit(True))
        judged = materialize(deletes.join(busy, "request_id", "left"))
        free = judged.where(there & F.col("_busy").isNull()).groupBy("master", "id").agg(F.min("seq").alias("until"))
        now_removed, now_numbered = materialize(free), _number(highest, books)
        asked = parsed.select(F.explode(F.array("target_id", C.whole("payment_id").value, C.whole("adjustment_id").value)).alias("_id")).distinct()
        relevant = lambda df: df.join(asked, "_id", "left_semi")
        before = empty if numbered is None else numbered
        same_masters = removed.exceptAll(now_removed).isEmpty() and now_removed.exceptAll(removed).isEmpty()
        same = same_masters and relevant(now_numbered).exceptAll(relevant(before)).isEmpty() and relevant(before).exceptAll(relevant(now_numbered)).isEmpty()
        removed, numbered = now_removed, now_numbered
        if same:
            break

    gone_at = removed.withColumnsRenamed({"master": "_m", "id": "_i"})
    judged = judged.join(gone_at, (F.col("master") == F.col("_m")) & (F.col("id") == F.col("_i")), "left")
    outcome = F.when(F.col("_busy").isNotNull(), "rejected").when(there & (F.col("seq") == F.col("until")), "deleted").otherwise("unchanged")
    answers += [found, judged.select("request_id", outcome.alias("outcome"), F.when(F.col("_busy").isNotNull(), "in_use").alias("reason"))]
    unknown = C.quarantine(parsed).where("reason = 'unknown_kind'").select("request_id", F.lit("rejected").alias("outcome"), "reason")
    outcomes = materialize(parsed.select("request_id", "seq", "kind", "payload").join(union_all([*answers, unknown]), "request_id"))

    tables = {}
    for name in schemas.BUSINESS_TABLES:
        if name in in_turn.TABLES:
            new = rows[name]
            for column, table in (("id", name), ("payment_id", "payments")):
                if column in new.columns:
                    ids = numbered.where(F.col("_table") == table).select("_id", "_place")
                    new = new.join(ids, F.col(column) == F.col("_place"), "left").withColumn(column, F.coalesce("_id", column)).drop("_id", "_place")
            tables[name] = B.Delta(base[name], materialize(new.select(*base[name].columns)), materialize(gone[name]))
        else:
            ids = removed.where(F.col("master") == name).select("id")
            tables[name] = B.Delta(base[name], t[name].join(base[name].select("id"), "id", "left_anti").select(*base[name].columns), ids)
    return B.ChangeBatch(outcomes.select("request_id", "seq", "kind", "outcome", "reason"), tables,
                         outcomes.where("outcome = 'rejected'").select("request_id", "seq", "kind", "payload", "reason"))


def apply_change_log(t: dict[str, DataFrame], raw: DataFrame, now: datetime) -> B.ChangeBatch:
    """All requests applied in turn; the number of requests per kind and outcome, the new tables, the quarantine."""
    batch = apply_in_turn(t, raw, now)
    known = batch.outcome.where(F.coalesce(F.col("reason") != "unknown_kind", F.lit(True)))
    return B.ChangeBatch(known.groupBy("kind", "outcome").agg(F.count(F.lit(1)).alias("requests")), batch.tables, batch.rejected)
