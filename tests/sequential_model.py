"""A one-request-at-a-time model of the change rules, in plain Python.

It applies requests in seq order to in-memory copies of the tables, exactly as
the rules read, with no attempt at speed. Tests compare the distributed batch
operators with it on real intake logs.
"""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import duckdb

WS = re.compile(r"^\s+|\s+$")


def load(root: str, table: str) -> list[dict]:
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{root}/{table}.parquet')")
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    s = WS.sub("", str(v))
    return s or None


def parse(payload: str):
    try:
        obj = json.loads(payload, parse_float=str, parse_int=str)
    except (ValueError, TypeError):
        return None
    if not isinstance(obj, dict):
        return None
    return {k: _text(v) for k, v in obj.items()}


def requests(root: str, *kinds: str) -> list[dict]:
    """First row per request_id of the given kinds, in seq order, with parsed fields."""
    first = {}
    for r in load(root, "change_requests"):
        if r["kind"] not in kinds:
            continue
        cur = first.get(r["request_id"])
        if cur is None or r["seq"] < cur["seq"]:
            first[r["request_id"]] = r
    out = sorted(first.values(), key=lambda r: r["seq"])
    for r in out:
        r["fields"] = parse(r["payload"])
    return out


class Bad(Exception):
    pass


def whole(f, name):
    v = f.get(name)
    if v is None:
        return None
    try:
        d = Decimal(v)
    except InvalidOperation:
        raise Bad(name)
    if d != d.to_integral_value():
        raise Bad(name)
    return int(d)


def money(f, name):
    v = f.get(name)
    if v is None:
        return None
    try:
        return Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        raise Bad(name)


def post_dispatches(root):
    orders = {o["id"]: dict(o) for o in load(root, "dealer_orders")}
    out = {}
    for r in requests(root, "dispatch.create"):
        f = r["fields"]
        res = (r["request_id"], "rejected", None, None)
        try:
            if f is None:
                raise Bad("payload")
            oid, n = whole(f, "order_id"), whole(f, "dispatch_qty")
            if f.get("dispatch_date") is not None and _ts(f["dispatch_date"]) is None:
                raise Bad("dispatch_date")
            if oid is None or f.get("transport_name") is None or not n or oid not in orders:
                raise Bad("missing")
            o = orders[oid]
            qty = o["qty"]
            p = o["pending_qty"] if o["pending_qty"] is not None else qty
            used = max(qty - p, 0)
            if n <= p and used + n <= qty:
                o["pending_qty"] = max(p - n, 0)
                o["status"] = "DISPATCHED" if used + n >= qty else "PARTIAL"
                res = (r["request_id"], "accepted", o["pending_qty"], o["status"])
        except Bad:
            pass
        out[r["request_id"]] = res
    return out


def void_dispatches(root):
    orders = {o["id"]: dict(o) for o in load(root, "dealer_orders")}
    disp = {d["id"]: d for d in load(root, "dispatch")}
    out = {}
    for r in requests(root, "dispatch.delete"):
        d = disp.pop(r["target_id"], None)
        if d is None:
            out[r["request_id"]] = (r["request_id"], "unchanged", None, None)
            continue
        o = orders.get(d["order_id"])
        if o is None:
            out[r["request_id"]] = (r["request_id"], "deleted", None, None)
            continue
        qty = o["qty"]
        p = o["pending_qty"] if o["pending_qty"] is not None else qty
        p = min(max(p + d["dispatch_qty"], 0), qty)
        o["pending_qty"] = p
        o["status"] = "PENDING" if p == qty else ("PARTIAL" if p > 0 else "DISPATCHED")
        out[r["request_id"]] = (r["request_id"], "deleted", p, o["status"])
    return out


def post_payments(root):
    orders = {o["id"]: dict(o) for o in load(root, "dealer_orders")}
    has_proof = {p["order_id"] for p in load(root, "delivery_proof")}
    has_row = {p["order_id"] for p in load(root, "payments")}
    out = {}
    for r in requests(root, "payment.create"):
        f = r["fields"]
        res = (r["request_id"], "rejected", None, None, None)
        try:
            if f is None:
                raise Bad("payload")
            oid, amt = whole(f, "order_id"), money(f, "amount")
            for k in ("date", "payment_date"):
                if f.get(k) is not None and _ts(f[k]) is None:
                    raise Bad(k)
            if oid is None or not amt or oid not in orders or oid not in has_proof:
                raise Bad("missing")
            o = orders[oid]
            base = Decimal("0") if (oid not in has_row and o["outstanding"] == 0) else o["paid_amount"]
            o["paid_amount"] = base + amt
            o["outstanding"] = max(o["amount"] - o["paid_amount"], Decimal("0"))
            o["payment_status"] = "Paid" if o["outstanding"] == 0 else "Partial"
            has_row.add(oid)
            res = (r["request_id"], "accepted", o["paid_amount"], o["outstanding"], o["payment_status"])
        except Bad:
            pass
        out[r["request_id"]] = res
    return out


def _ts(text):
    m = re.match(r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?$", text)
    return text if m else None


def apply_advances(root):
    adv = {a["id"]: a for a in load(root, "advance_payments")}
    orders = {o["id"] for o in load(root, "dealer_orders")}
    pays = {p["id"] for p in load(root, "payments")}
    total = {}
    for j in load(root, "advance_payment_adjustments"):
        total[j["advance_payment_id"]] = total.get(j["advance_payment_id"], Decimal("0")) + j["adjusted_amount"]
    out = {}
    for r in requests(root, "advance.adjust"):
        f = r["fields"]
        aid = r["target_id"]
        known = aid in adv
        res = (r["request_id"], "rejected", total.get(aid, Decimal("0")) if known else None)
        try:
            if f is None:
                raise Bad("payload")
            oid, amt, pid = whole(f, "order_id"), money(f, "adjusted_amount"), whole(f, "payment_id")
            if not known or oid is None or oid not in orders or (pid is not None and pid not in pays) or not amt:
                raise Bad("missing")
            cand = total.get(aid, Decimal("0")) + amt
            if cand <= adv[aid]["amount"]:
                total[aid] = cand
                res = (r["request_id"], "accepted", cand)
        except Bad:
            pass
        out[r["request_id"]] = res
    return out


def _settle_delivery(orders, proofs, dispatched, oid):
    o = orders[oid]
    mine = [p for p in proofs.values() if p["order_id"] == oid]
    d = sum((p["delivered_qty"] or 0) for p in mine)
    pending = max(o["qty"] - d, 0)
    status = "DELIVERED" if mine else ("DISPATCHED" if oid in dispatched else "PENDING")
    return d, pending, status


def void_deliveries(root):
    orders = {o["id"]: dict(o) for o in load(root, "dealer_orders")}
    proofs = {p["id"]: dict(p) for p in load(root, "delivery_proof")}
    dispatched = {d["order_id"] for d in load(root, "dispatch")}
    out = {}
    for r in requests(root, "delivery.delete"):
        p = proofs.pop(r["target_id"], None)
        if p is None:
            out[r["request_id"]] = (r["request_id"], "unchanged", None, None, None)
            continue
        out[r["request_id"]] = (r["request_id"], "deleted", *_settle_delivery(orders, proofs, dispatched, p["order_id"]))
    return out


def amend_deliveries(root):
    orders = {o["id"]: dict(o) for o in load(root, "dealer_orders")}
    proofs = {p["id"]: dict(p) for p in load(root, "delivery_proof")}
    dispatched = {d["order_id"] for d in load(root, "dispatch")}
    out = {}
    for r in requests(root, "delivery.update"):
        f = r["fields"]
        res = (r["request_id"], "rejected", None, None, None)
        try:
            if f is None or r["target_id"] not in proofs:
                raise Bad("unknown")
            oid, dq = whole(f, "order_id"), whole(f, "delivered_qty")
            if f.get("delivery_date") is not None and _ts(f["delivery_date"]) is None:
                raise Bad("date")
            if oid is None or oid not in orders:
                raise Bad("order")
            proofs[r["target_id"]]["order_id"] = oid
            proofs[r["target_id"]]["delivered_qty"] = dq
            res = (r["request_id"], "accepted", *_settle_delivery(orders, proofs, dispatched, oid))
        except Bad:
            pass
        out[r["request_id"]] = res
    return out


def _settle_payment(orders, pays, oid):
    o = orders[oid]
    paid = sum((p["amount"] for p in pays.values() if p["order_id"] == oid), Decimal("0"))
    owed = max(o["amount"] - paid, Decimal("0"))
    status = "Pending" if paid == 0 else ("Paid" if owed == 0 else "Partial")
    return paid, owed, status


def edit_payments(root, kind):
    orders = {o["id"]: dict(o) for o in load(root, "dealer_orders")}
    pays = {p["id"]: dict(p) for p in load(root, "payments")}
    out = {}
    for r in requests(root, kind):
        f = r["fields"]
        res = (r["request_id"], "rejected", None, None, None)
        try:
            if f is None or r["target_id"] not in pays:
                raise Bad("unknown")
            amt = money(f, "amount")
            if kind == "ledger.payment.update":
                if f.get("date") is not None and _ts(f["date"]) is None:
                    raise Bad("date")
                if not amt:
                    raise Bad("amount")
            else:
                for k in ("date", "payment_date"):
                    if f.get(k) is not None and _ts(f[k]) is None:
                        raise Bad(k)
                if f.get("date") is None and f.get("payment_date") is None:
                    raise Bad("date")
                amt = amt if amt is not None else Decimal("0")
            p = pays[r["target_id"]]
            p["amount"] = amt
            oid = p["order_id"]
            if oid in orders:
                res = (r["request_id"], "accepted", *_settle_payment(orders, pays, oid))
            else:
                res = (r["request_id"], "accepted", None, None, None)
        except Bad:
            pass
        out[r["request_id"]] = res
    return out


def void_payments(root):
    orders = {o["id"]: dict(o) for o in load(root, "dealer_orders")}
    pays = {p["id"]: dict(p) for p in load(root, "payments")}
    out = {}
    for r in requests(root, "payment.delete"):
        p = pays.pop(r["target_id"], None)
        if p is None:
            out[r["request_id"]] = (r["request_id"], "unchanged", None, None, None)
        elif p["order_id"] in orders:
            out[r["request_id"]] = (r["request_id"], "deleted", *_settle_payment(orders, pays, p["order_id"]))
        else:
            out[r["request_id"]] = (r["request_id"], "deleted", None, None, None)
    return out


def void_advances(root):
    adv = {a["id"] for a in load(root, "advance_payments")}
    adjusted = {j["advance_payment_id"] for j in load(root, "advance_payment_adjustments")}
    out = {}
    for r in requests(root, "advance.delete"):
        a = r["target_id"]
        if a in adjusted:
            out[r["request_id"]] = (r["request_id"], "rejected")
        elif a in adv:
            adv.discard(a)
            out[r["request_id"]] = (r["request_id"], "deleted")
        else:
            out[r["request_id"]] = (r["request_id"], "unchanged")
    return out


def reverse_adjustments(root):
    adj = {(j["id"], j["advance_payment_id"]) for j in load(root, "advance_payment_adjustments")}
    out = {}
    for r in requests(root, "advance.adjustment.delete"):
        f = r["fields"]
        try:
            jid = whole(f, "adjustment_id") if f is not None else None
        except Bad:
            jid = None
        if jid is None:
            out[r["request_id"]] = (r["request_id"], "rejected")
        elif (jid, r["target_id"]) in adj:
            adj.discard((jid, r["target_id"]))
            out[r["request_id"]] = (r["request_id"], "deleted")
        else:
            out[r["request_id"]] = (r["request_id"], "unchanged")
    return out


def _next_ids(rows):
    top = max((r["id"] for r in rows), default=0)
    while True:
        top += 1
        yield top


def post_deliveries(root):
    orders = {o["id"]: dict(o) for o in load(root, "dealer_orders")}
    ids = _next_ids(load(root, "delivery_proof"))
    out = {}
    for r in requests(root, "delivery.create"):
        f = r["fields"]
        res = (r["request_id"], "rejected", None, None, None, None)
        try:
            if f is None:
                raise Bad("payload")
            oid, dq = whole(f, "order_id"), whole(f, "delivered_qty")
            if f.get("delivery_date") is not None and _ts(f["delivery_date"]) is None:
                raise Bad("date")
            if oid is None or oid not in orders or f.get("proof_link") is None:
                raise Bad("missing")
            dq = dq or 0
            o = orders[oid]
            o["delivered_qty"], o["pending_qty"], o["status"] = dq, max(o["qty"] - dq, 0), "DELIVERED"
            res = (r["request_id"], "accepted", next(ids), dq, o["pending_qty"], "DELIVERED")
        except Bad:
            pass
        out[r["request_id"]] = res
    return out


def ingest_dealers(root):
    ids = _next_ids(load(root, "dealers"))
    limits = {"dealer_name": 100, "phone": 20, "dealer_code": 30, "district": 100, "state": 100}
    out = {}
    for r in requests(root, "dealer.create"):
        f = r["fields"]
        ok = f is not None and all(f.get(k) is not None for k in ("dealer_name", "phone", "address"))
        ok = ok and all(f.get(k) is None or len(f[k]) <= n for k, n in limits.items())
        if ok:
            party = "NON_PACS" if f.get("party_type") == "NON_PACS" else "PACS"
            out[r["request_id"]] = (r["request_id"], "accepted", next(ids), f["dealer_name"], party, f["phone"])
        else:
            out[r["request_id"]] = (r["request_id"], "rejected", None, None, None, None)
    return out


def post_advances(root):
    dealers = {d["id"] for d in load(root, "dealers")}
    ids = _next_ids(load(root, "advance_payments"))
    out = {}
    for r in requests(root, "advance.create"):
        f = r["fields"]
        res = (r["request_id"], "rejected", None, None, None, None)
        try:
            if f is None:
                raise Bad("payload")
            did, amt = whole(f, "dealer_id"), money(f, "amount")
            if f.get("payment_date") is not None and _ts(f["payment_date"]) is None:
                raise Bad("date")
            if did not in dealers or not amt:
                raise Bad("missing")
            res = (r["request_id"], "accepted", next(ids), did, amt, f.get("mode") or "NEFT/RTGS")
        except Bad:
            pass
        out[r["request_id"]] = res
    return out


def delete_masters(root):
    tables = {"dealer.delete": "dealers", "product.delete": "products", "employee.delete": "employees",
              "transport.delete": "transport"}
    rows = {t: {r["id"] for r in load(root, t)} for t in tables.values()}
    orders = load(root, "dealer_orders")
    used = {
        "dealers": {o["dealer_id"] for o in orders} | {a["dealer_id"] for a in load(root, "advance_payments")},
        "products": {o["product_id"] for o in orders},
        "employees": {o["employee_id"] for o in orders if o["employee_id"] is not None},
        "transport": set(),
    }
    out = {}
    for r in requests(root, *tables):
        t = tables[r["kind"]]
        tid = r["target_id"]
        if tid in used[t]:
            out[r["request_id"]] = (r["request_id"], "rejected")
        elif tid in rows[t]:
            rows[t].discard(tid)
            out[r["request_id"]] = (r["request_id"], "deleted")
        else:
            out[r["request_id"]] = (r["request_id"], "unchanged")
    return out


def delete_orders(root):
    orders = {o["id"] for o in load(root, "dealer_orders")}
    counts = {}
    for name in ("payments", "dispatch", "delivery_proof", "advance_payment_adjustments"):
        c = {}
        for row in load(root, name):
            c[row["order_id"]] = c.get(row["order_id"], 0) + 1
        counts[name] = c
    out = {}
    for r in requests(root, "order.delete"):
        oid = r["target_id"]
        if oid in orders:
            orders.discard(oid)
            out[r["request_id"]] = (r["request_id"], "deleted", *[counts[n].get(oid, 0) for n in counts])
        else:
            out[r["request_id"]] = (r["request_id"], "unchanged", 0, 0, 0, 0)
    return out


def _dealer_lookup(root):
    keys = {}
    for d in load(root, "dealers"):
        cands = [str(d["id"]), "deal" + str(d["id"])]
        code = (d["dealer_code"] or "").strip().lower()
        if code:
            cands.append(code)
        for k in cands:
            keys[k] = min(keys.get(k, d["id"]), d["id"])
    return keys


def book_orders(root):
    keys = _dealer_lookup(root)
    products = {p["id"]: p["rate"] for p in load(root, "products")}
    employees = {e["id"] for e in load(root, "employees")}
    ids = _next_ids(load(root, "dealer_orders"))
    out = {}
    for r in requests(root, "order.create"):
        f = r["fields"]
        res = (r["request_id"], "rejected", None, None, None, None, None, None, None)
        try:
            if f is None:
                raise Bad("payload")
            token = (f.get("dealer") or "").lower()
            dealer = keys.get(token) if token else None
            pid, qty, emp = whole(f, "product_id"), whole(f, "qty"), whole(f, "employee_id")
            paid_sent = money(f, "paid_amount")
            for k in ("order_date",):
                if f.get(k) is not None and _ts(f[k]) is None:
                    raise Bad(k)
            if f.get("credit_due_date") is not None and _ts(f["credit_due_date"]) is None:
                raise Bad("due")
            rate = money(f, "rate") if f.get("rate") is not None else products.get(pid)
            if dealer is None or pid not in products or f.get("payment_type") is None or not qty or not rate:
                raise Bad("missing")
            if emp is not None and emp not in employees:
                raise Bad("employee")
            amount = (Decimal(qty) * rate).quantize(Decimal("0.01"))
            if abs(amount) >= Decimal("100000000"):
                raise Bad("range")
            paid = amount if f["payment_type"] == "CASH" else (paid_sent if paid_sent is not None else Decimal("0"))
            owed = max(amount - paid, Decimal("0"))
            status = f.get("payment_status") or ("Paid" if owed == 0 else "Partial")
            res = (r["request_id"], "accepted", next(ids), dealer, qty, rate, amount, paid, owed)
            out[r["request_id"]] = res + (status,)
            continue
        except Bad:
            pass
        out[r["request_id"]] = res + (None,)
    return out


def amend_advances(root):
    adv = {a["id"]: dict(a) for a in load(root, "advance_payments")}
    out = {}
    for r in requests(root, "advance.update"):
        f = r["fields"]
        a = adv.get(r["target_id"])
        if a is None:
            out[r["request_id"]] = (r["request_id"], "unchanged", None, None, None)
            continue
        try:
            if f is None:
                raise Bad("payload")
            amt = money(f, "amount")
            if f.get("payment_date") is not None and _ts(f["payment_date"]) is None:
                raise Bad("date")
            if not amt or f.get("payment_date") is None:
                raise Bad("missing")
            a["amount"], a["mode"] = amt, f.get("mode")
            out[r["request_id"]] = (r["request_id"], "accepted", a["dealer_id"], a["amount"], a["mode"])
        except Bad:
            out[r["request_id"]] = (r["request_id"], "rejected", a["dealer_id"], a["amount"], a["mode"])
    return out


def replace_orders(root):
    orders = {o["id"]: dict(o) for o in load(root, "dealer_orders")}
    dealers = {d["id"] for d in load(root, "dealers")}
    products = {p["id"] for p in load(root, "products")}
    out = {}
    for r in requests(root, "order.update"):
        f = r["fields"]
        none = (None,) * 6
        if f is None:
            out[r["request_id"]] = (r["request_id"], "rejected") + none
            continue
        if r["target_id"] not in orders:
            out[r["request_id"]] = (r["request_id"], "unchanged") + none
            continue
        try:
            did, pid, qty = whole(f, "dealer_id"), whole(f, "product_id"), whole(f, "qty") or 0
            whole(f, "employee_id")
            rate, paid, dq = money(f, "rate") or Decimal("0"), money(f, "paid_amount"), whole(f, "delivered_qty")
            for k in ("order_date", "credit_due_date"):
                if f.get(k) is not None and _ts(f[k]) is None:
                    raise Bad(k)
            if did not in dealers or pid not in products or f.get("order_date") is None:
                raise Bad("missing")
            amount = (Decimal(qty) * rate).quantize(Decimal("0.01"))
            if abs(amount) >= Decimal("100000000"):
                raise Bad("range")
            ptype = f.get("payment_type") or "CREDIT"
            paid = amount if ptype == "CASH" else min(paid if paid is not None else Decimal("0"), amount)
            owed = max(amount - paid, Decimal("0"))
            dq = dq or 0
            pending = max(qty - dq, 0)
            status = f.get("status") or ("DELIVERED" if dq > 0 else "PENDING")
            out[r["request_id"]] = (r["request_id"], "accepted", qty, amount, paid, owed, pending, status)
        except Bad:
            out[r["request_id"]] = (r["request_id"], "rejected") + none
    return out


def reprice_orders(root):
    orders = {o["id"]: dict(o) for o in load(root, "dealer_orders")}
    paid_rows = {}
    for p in load(root, "payments"):
        paid_rows[p["order_id"]] = paid_rows.get(p["order_id"], Decimal("0")) + p["amount"]
    out = {}
    for r in requests(root, "ledger.order.update"):
        f = r["fields"]
        none = (None,) * 6
        o = orders.get(r["target_id"])
        if f is None:
            out[r["request_id"]] = (r["request_id"], "rejected") + none
            continue
        if o is None:
            out[r["request_id"]] = (r["request_id"], "unchanged") + none
            continue
        try:
            qty, rate = whole(f, "qty"), money(f, "rate")
            for k in ("order_date", "credit_due_date", "recovery_due_date"):
                if f.get(k) is not None and _ts(f[k]) is None:
                    raise Bad(k)
            if not qty or not rate:
                raise Bad("missing")
            amount = (Decimal(qty) * rate).quantize(Decimal("0.01"))
            if abs(amount) >= Decimal("100000000"):
                raise Bad("range")
            p = paid_rows.get(o["id"], Decimal("0"))
            paid = p if p > 0 else (amount if o["payment_type"] == "CASH" else o["paid_amount"])
            owed = max(amount - paid, Decimal("0"))
            status = "Pending" if paid == 0 else ("Paid" if owed == 0 else "Partial")
            o.update(qty=qty, amount=amount, paid_amount=paid)
            out[r["request_id"]] = (r["request_id"], "accepted", qty, amount, paid, owed, status, o["pending_qty"])
        except Bad:
            out[r["request_id"]] = (r["request_id"], "rejected") + none
    return out


def amend_dispatches(root):
    orders = {o["id"]: dict(o) for o in load(root, "dealer_orders")}
    disp = {d["id"]: dict(d) for d in load(root, "dispatch")}
    out = {}
    for r in requests(root, "dispatch.update"):
        f = r["fields"]
        d = disp.get(r["target_id"])
        if f is None or d is None:
            out[r["request_id"]] = (r["request_id"], "rejected", None if d is None else d["order_id"], None, None)
            continue
        bad = False
        try:
            sent_order = whole(f, "order_id")
        except Bad:
            sent_order, bad = None, True
        try:
            sent_n = whole(f, "dispatch_qty")
        except Bad:
            sent_n, bad = None, True
        if f.get("dispatch_date") is not None and _ts(f["dispatch_date"]) is None:
            bad = True
        bad = bad or f.get("dispatch_date") is None or f.get("transport_name") is None
        new = sent_order if sent_order is not None else d["order_id"]
        n = sent_n if sent_n is not None else d["dispatch_qty"]
        res = (r["request_id"], "rejected", new, None, None)
        if not bad and new in orders and n:
            o = orders[new]
            qty = o["qty"]
            base = o["pending_qty"] if o["pending_qty"] is not None else qty
            p = base if new != d["order_id"] else max(base + d["dispatch_qty"], 0)
            used = max(qty - p, 0)
            if n <= p and used + n <= qty:
                res = (r["request_id"], "accepted", new, max(p - n, 0), "DISPATCHED" if used + n >= qty else "PARTIAL")
                left = orders.get(d["order_id"])
                if left is not None and left is not o:
                    base = left["pending_qty"] if left["pending_qty"] is not None else left["qty"]
                    left["pending_qty"] = min(max(base + d["dispatch_qty"], 0), left["qty"])
                o["pending_qty"] = max(p - n, 0)
                d["order_id"], d["dispatch_qty"] = new, n
        out[r["request_id"]] = res
    return out


def ingest(root, table, kind, required, limits, extra=None):
    ids = _next_ids(load(root, table))
    out = {}
    for r in requests(root, kind):
        f = r["fields"]
        ok = f is not None and all(f.get(k) is not None for k in required)
        ok = ok and all(f.get(k) is None or len(f[k]) <= n for k, n in limits.items())
        if ok and extra is not None:
            try:
                ok = extra(f)
            except Bad:
                ok = False
        out[r["request_id"]] = (r["request_id"], "accepted", next(ids)) if ok else (r["request_id"], "rejected", None)
    return out
