"""What each kind of request does to the books of one group of linked orders and advances.

The books hold the group's rows of six tables as earlier requests left them. A
request either changes them and is answered ``accepted`` or ``deleted``, finds
nothing to do (``unchanged``), or is refused and changes nothing.
"""

from __future__ import annotations

import json
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from cashcycle.functions.rules import MAX_MONEY, MAX_QUANTITY

ORDERS, DISPATCHES, PROOFS, PAYMENTS = "dealer_orders", "dispatch", "delivery_proof", "payments"
ADVANCES, ADJUSTMENTS = "advance_payments", "advance_payment_adjustments"
TABLES = (ORDERS, DISPATCHES, PROOFS, PAYMENTS, ADVANCES, ADJUSTMENTS)
END = "end"
_LINKS = ("order_id", "payment_id", "advance_payment_id")
MASTERS = {"dealer_id": "dealers", "product_id": "products", "employee_id": "employees"}
_NEVER = 2 ** 62
_ZERO = Decimal("0.00")
_DISPATCH_TEXT = ("invoice_no", "transport_name", "vehicle_no", "driver_name", "driver_phone", "lr_no", "eway_bill", "dispatch_remarks")
_PROOF_TEXT = ("received_by", "condition_status", "proof_link", "notes")


class Refused(Exception):
    """A request that breaks a rule; the message is the reason."""


class Unchanged(Exception):
    """A request that finds nothing to change."""


def _need(held: bool, reason: str) -> None:
    if not held:
        raise Refused(reason)


class Request:
    """One request: its typed values, its texts, and the time of the run."""

    def __init__(self, row: dict):
        self.kind, self.seq, self.now = row["kind"], int(row["seq"]), row["now"]
        self.target = None if row["target"] is None else int(row["target"])
        self.values = json.loads(row["typed"] or "{}", parse_float=Decimal)
        self.texts = json.loads(row["texts"]) if row["texts"] else None
        self.row = json.loads(row["row"], parse_float=Decimal) if row["row"] else None
        self.new_id = -self.seq - 1  # until all new rows are numbered

    def read(self, *names: str) -> list:
        """The values of these fields; a text that is not such a value refuses the request."""
        _need(self.texts is not None, "invalid_payload")
        _need(not set(names) & set(self.values.get("unreadable", ())), "unreadable_field")
        return [self.values.get(name) for name in names]

    def text(self, name: str) -> str | None:
        return self.texts.get(name)


class Books:
    """Rows of one group by table and id, which have been changed and added, and which masters its orders and advances named when."""

    def __init__(self):
        self.rows = {table: {} for table in TABLES}
        self.index = defaultdict(set)
        self.changed, self.undo, self.since, self.spans, self.added = set(), [], {}, [], []

    def of(self, table: str, column: str, value) -> list[dict]:
        return [self.rows[table][key] for key in sorted(self.index[table, column, value])]

    def set(self, table: str, key: int, row: dict | None) -> dict | None:
        """Put a row in its place, or nothing; returns the one before."""
        old = self.rows[table].pop(key, None)
        for column in _LINKS:
            if old is not None and column in old:
                self.index[table, column, old[column]].discard(key)
            if row is not None and column in row:
                self.index[table, column, row[column]].add(key)
        if row is not None:
            self.rows[table][key] = row
        return old

    def put(self, table: str, row: dict) -> None:
        self.undo.append((table, row["id"], self.set(table, row["id"], row)))

    def edit(self, table: str, key: int, **values) -> None:
        self.put(table, {**self.rows[table][key], **values})

    def drop(self, table: str, key: int) -> None:
        self.undo.append((table, key, self.set(table, key, None)))

    # ------------------------------------------------------------ orders' state

    def send(self, order: int, n: int, back: int = 0) -> None:
        """Take ``n`` from the order's undispatched quantity, after giving ``back`` what an edited dispatch held."""
        o = self.rows[ORDERS][order]
        pending = o["qty"] if o.get("pending_qty") is None else o["pending_qty"]
        pending = max(pending + back, 0) if back else pending
        room = min(pending, o["qty"])
        _need(n <= room, "insufficient_pending")
        _need(max(-n, pending - n) <= MAX_QUANTITY, "quantity_out_of_range")
        self.edit(ORDERS, order, pending_qty=max(pending - n, 0), status="DISPATCHED" if n == room else "PARTIAL")

    def give_back(self, order: int, n: int) -> None:
        o = self.rows[ORDERS].get(order)
        if o is not None:
            pending = o["qty"] if o.get("pending_qty") is None else o["pending_qty"]
            pending = min(max(pending + n, 0), o["qty"])
            self.edit(ORDERS, order, pending_qty=pending, status="PENDING" if pending == o["qty"] else "PARTIAL" if pending > 0 else "DISPATCHED")

    def settle_delivery(self, order: int) -> None:
        o, proofs = self.rows[ORDERS].get(order), self.of(PROOFS, "order_id", order)
        if o is not None:
            delivered = sum(p.get("delivered_qty") or 0 for p in proofs)
            pending = max(o["qty"] - delivered, 0)
            _need(abs(delivered) <= MAX_QUANTITY and pending <= MAX_QUANTITY, "quantity_out_of_range")
            status = "DELIVERED" if proofs else "DISPATCHED" if self.of(DISPATCHES, "order_id", order) else "PENDING"
            self.edit(ORDERS, order, delivered_qty=delivered, pending_qty=pending, status=status)

    def owe(self, order: int, paid: Decimal, payment_status: str | None = None, **values) -> None:
        """Set what is paid, what that leaves owing, and the status that follows unless one is given."""
        o = self.rows[ORDERS][order] | values
        owed = max(o["amount"] - paid, _ZERO)
        _need(max(abs(paid), owed) <= MAX_MONEY, "paid_amount_out_of_range")
        payment_status = payment_status or ("Pending" if paid == 0 else "Paid" if owed == 0 else "Partial")
        self.edit(ORDERS, order, **values, paid_amount=paid, outstanding=owed, payment_status=payment_status)

    def settle_payment(self, order: int) -> None:
        if order in self.rows[ORDERS]:
            self.owe(order, sum((p["amount"] for p in self.of(PAYMENTS, "order_id", order)), _ZERO))

    # ----------------------------------------------------------------- requests

    def create(self, r: Request) -> None:
        """A booked order or a received advance, checked and numbered beforehand."""
        self.put(ORDERS if r.kind == "order.create" else ADVANCES, r.row)

    def replace_order(self, r: Request) -> None:
        dealer, product, employee, qty, rate, paid, delivered, day, due = r.read(
            "dealer_id", "product_id", "employee_id", "qty", "rate", "paid_amount", "delivered_qty", "order_date", "credit_due_date")
        _need(r.values["dealer_known"], "unknown_dealer")
        _need(r.values["product_known"], "unknown_product")
        _need(day is not None, "missing:order_date")
        qty, rate, delivered, kind = qty or 0, rate or _ZERO, delivered or 0, r.text("payment_type") or "CREDIT"
        amount = self._price(qty, rate)
        paid = amount if kind == "CASH" else min(paid or _ZERO, amount)
        owed, pending = max(amount - paid, _ZERO), max(qty - delivered, 0)
        _need(owed <= MAX_MONEY, "outstanding_out_of_range")
        _need(abs(delivered) <= MAX_QUANTITY and pending <= MAX_QUANTITY, "quantity_out_of_range")
        self.edit(
            ORDERS, r.target, order_date=day, dealer_id=dealer, product_id=product, employee_id=employee, qty=qty, rate=rate, amount=amount,
            payment_type=kind, credit_due_date=due, payment_status=r.text("payment_status") or ("Paid" if owed == 0 else "Partial"),
            paid_amount=paid, outstanding=owed, delivered_qty=delivered, pending_qty=pending, confirmation_message=r.text("confirmation_message"),
            notes=r.text("notes"), status=r.text("status") or ("DELIVERED" if delivered > 0 else "PENDING"))

    @staticmethod
    def _price(qty: int, rate: Decimal) -> Decimal:
        amount = (qty * rate).quantize(Decimal("0.01"), ROUND_HALF_UP)
        _need(abs(qty) <= MAX_QUANTITY and abs(amount) <= MAX_MONEY, "amount_out_of_range")
        return amount

    def reprice_order(self, r: Request) -> None:
        qty, rate, day, due, recovery = r.read("qty", "rate", "order_date", "credit_due_date", "recovery_due_date")
        _need(bool(qty), "missing:qty")
        _need(bool(rate), "missing:rate")
        o = self.rows[ORDERS][r.target]
        amount, paid = self._price(qty, rate), sum((p["amount"] for p in self.of(PAYMENTS, "order_id", r.target)), _ZERO)
        if paid <= 0:
            paid = amount if o["payment_type"] == "CASH" else o["paid_amount"]
        self.owe(r.target, paid, qty=qty, rate=rate, amount=amount, notes=r.text("notes"), credit_due_date=due, recovery_due_date=recovery,
                 order_date=day or o["order_date"], status=r.text("status") or o.get("status"))

    def delete_order(self, r: Request) -> None:
        for row in self.of(PAYMENTS, "order_id", r.target):
            self.unlink(row["id"])
        for table in (PAYMENTS, DISPATCHES, PROOFS, ADJUSTMENTS):
            for row in self.of(table, "order_id", r.target):
                self.drop(table, row["id"])
        self.drop(ORDERS, r.target)

    def unlink(self, payment: int) -> None:
        for row in self.of(ADJUSTMENTS, "payment_id", payment):
            self.edit(ADJUSTMENTS, row["id"], payment_id=None)

    def post_dispatch(self, r: Request) -> None:
        order, n, day = r.read("order_id", "dispatch_qty", "dispatch_date")
        _need(order is not None, "missing:order_id")
        _need(r.text("transport_name") is not None, "missing:transport_name")
        _need(bool(n) and abs(n) <= MAX_QUANTITY, "missing:dispatch_qty")
        _need(order in self.rows[ORDERS], "unknown_order")
        self.send(order, n)
        self.put(DISPATCHES, {"id": r.new_id, "order_id": order, "dispatch_qty": n, "dispatch_date": day or r.now, "created_at": r.now}
                 | {name: r.text(name) for name in _DISPATCH_TEXT})

    def amend_dispatch(self, r: Request) -> None:
        order, n, day = r.read("order_id", "dispatch_qty", "dispatch_date")
        _need(r.text("transport_name") is not None, "missing:transport_name")
        _need(day is not None, "missing:dispatch_date")
        d = self.rows[DISPATCHES][r.target]
        order, n = d["order_id"] if order is None else order, d["dispatch_qty"] if n is None else n
        _need(order in self.rows[ORDERS], "unknown_order")
        _need(bool(n), "missing:dispatch_qty")
        moved = order != d["order_id"]
        self.send(order, n, 0 if moved else d["dispatch_qty"] or 0)
        if moved:
            self.give_back(d["order_id"], d["dispatch_qty"] or 0)
        self.edit(DISPATCHES, r.target, order_id=order, dispatch_qty=n, dispatch_date=day, **{name: r.text(name) for name in _DISPATCH_TEXT})

    def void_dispatch(self, r: Request) -> None:
        d = self.rows[DISPATCHES][r.target]
        self.drop(DISPATCHES, r.target)
        self.give_back(d["order_id"], d["dispatch_qty"] or 0)

    def post_delivery(self, r: Request) -> None:
        order, n, day = r.read("order_id", "delivered_qty", "delivery_date")
        n = n or 0
        _need(abs(n) <= MAX_QUANTITY, "delivered_qty_out_of_range")
        _need(order is not None, "missing:order_id")
        _need(order in self.rows[ORDERS], "unknown_order")
        _need(r.text("proof_link") is not None, "missing:proof_link")
        pending = max(self.rows[ORDERS][order]["qty"] - n, 0)
        _need(pending <= MAX_QUANTITY, "pending_qty_out_of_range")
        self.edit(ORDERS, order, delivered_qty=n, pending_qty=pending, status="DELIVERED")
        self.put(PROOFS, {"id": r.new_id, "order_id": order, "image": "", "delivery_date": day, "delivered_qty": n, "pending_qty": pending, "upload_date": r.now}
                 | {name: r.text(name) for name in (*_PROOF_TEXT, "receiver_phone", "employee_ref")})

    def amend_delivery(self, r: Request) -> None:
        order, n, day = r.read("order_id", "delivered_qty", "delivery_date")
        _need(abs(n or 0) <= MAX_QUANTITY, "delivered_qty_out_of_range")
        _need(order is not None, "missing:order_id")
        _need(order in self.rows[ORDERS], "unknown_order")
        self.edit(PROOFS, r.target, order_id=order, delivered_qty=n, delivery_date=day, **{name: r.text(name) for name in _PROOF_TEXT})
        self.settle_delivery(order)

    def void_delivery(self, r: Request) -> None:
        order = self.rows[PROOFS][r.target]["order_id"]
        self.drop(PROOFS, r.target)
        self.settle_delivery(order)

    def post_payment(self, r: Request) -> None:
        order, amount, day, other = r.read("order_id", "amount", "date", "payment_date")
        _need(order is not None, "missing:order_id")
        _need(bool(amount), "missing:amount")
        _need(order in self.rows[ORDERS], "unknown_order")
        _need(bool(self.of(PROOFS, "order_id", order)), "no_delivery_proof")
        o = self.rows[ORDERS][order]
        paid = (_ZERO if o["outstanding"] == 0 and not self.of(PAYMENTS, "order_id", order) else o["paid_amount"]) + amount
        self.owe(order, paid, "Paid" if o["amount"] <= paid else "Partial")
        self.put(PAYMENTS, {
            "id": r.new_id, "order_id": order, "amount": amount, "mode": r.text("mode") or "NEFT/RTGS", "reference_no": r.text("reference_no"),
            "status": r.text("status") or self.rows[ORDERS][order]["payment_status"], "notes": r.text("notes"), "date": day or other or r.now})

    def amend_payment(self, r: Request) -> None:
        p, correction = self.rows[PAYMENTS][r.target], r.kind == "ledger.payment.update"
        amount, day, *other = r.read("amount", "date") if correction else r.read("amount", "date", "payment_date")
        day, status = day or (other[0] if other else None), r.text("status")
        if correction:
            _need(bool(amount), "missing:amount")
            day, status = day or p.get("date"), status or p.get("status")
        _need(day is not None, "missing:date")
        self.edit(PAYMENTS, r.target, amount=amount or _ZERO, date=day, status=status, **{name: r.text(name) for name in ("mode", "reference_no", "notes")})
        self.settle_payment(p["order_id"])

    def void_payment(self, r: Request) -> None:
        order = self.rows[PAYMENTS][r.target]["order_id"]
        self.drop(PAYMENTS, r.target)
        self.unlink(r.target)
        self.settle_payment(order)

    def amend_advance(self, r: Request) -> None:
        amount, day = r.read("advance_amount", "payment_date")
        _need(bool(amount), "missing:amount")
        _need(day is not None, "missing:payment_date")
        self.edit(ADVANCES, r.target, amount=amount, payment_date=day, **{name: r.text(name) for name in ("mode", "reference_no", "remarks")})

    def apply_advance(self, r: Request) -> None:
        order, amount, payment = r.read("order_id", "adjusted_amount", "payment_id")
        _need(r.target in self.rows[ADVANCES], "unknown_advance")
        _need(order is not None, "missing:order_id")
        _need(order in self.rows[ORDERS], "unknown_order")
        _need(payment is None or payment in self.rows[PAYMENTS], "unknown_payment")
        _need(bool(amount), "missing:adjusted_amount")
        total = sum((j["adjusted_amount"] for j in self.of(ADJUSTMENTS, "advance_payment_id", r.target)), amount)
        _need(total <= self.rows[ADVANCES][r.target]["amount"], "exceeds_advance")
        self.put(ADJUSTMENTS, {"id": r.new_id, "advance_payment_id": r.target, "order_id": order, "payment_id": payment,
                               "adjusted_amount": amount, "adjustment_date": r.now, "created_at": r.now})

    def reverse_adjustment(self, r: Request) -> None:
        key, = r.read("adjustment_id")
        _need(key is not None, "missing:adjustment_id")
        if self.rows[ADJUSTMENTS].get(key, {}).get("advance_payment_id") != r.target:
            raise Unchanged
        self.drop(ADJUSTMENTS, key)

    def void_advance(self, r: Request) -> None:
        _need(not self.of(ADJUSTMENTS, "advance_payment_id", r.target), "has_adjustments")
        if r.target not in self.rows[ADVANCES]:
            raise Unchanged
        self.drop(ADVANCES, r.target)

    def answer(self, r: Request) -> tuple[str, str | None]:
        """Apply a request; its outcome and, if refused, the reason."""
        table, missing, apply = _KINDS[r.kind]
        self.undo = []
        try:
            if table is not None and r.target not in self.rows[table]:
                _need(r.kind.endswith("delete") or r.texts is not None, "invalid_payload")
                _need(missing is None, missing)
                raise Unchanged
            apply(self, r)
        except Unchanged:
            return "unchanged", None
        except Refused as refusal:
            for change in reversed(self.undo):
                self.set(*change)
            return "rejected", str(refusal)
        first = {(table, key): old for table, key, old in reversed(self.undo)}
        self.changed |= first.keys()
        self.added += [(table, key, self.rows[table][key]["order_id"]) for table, key in first if key == r.new_id]
        for (table, key), old in first.items():
            self.note_masters(table, key, old, self.rows[table].get(key), r.seq)
        return "deleted" if r.kind.endswith("delete") else "accepted", None

    def note_masters(self, table: str, key: int, old: dict | None, new: dict | None, seq: int) -> None:
        """Record from when to when a row named its dealer, product and rep."""
        if table not in (ORDERS, ADVANCES):
            return
        for column, master in MASTERS.items():
            was, now = ((row or {}).get(column) for row in (old, new))
            if was != now:
                since = self.since.pop((table, key, column), -1)
                if was is not None:
                    self.spans.append((master, was, since, seq))
                self.since[table, key, column] = seq

    def close(self) -> dict:
        """What has changed: rows, removed ids, the time spans in which masters were named, and all rows added, later removed ones too."""
        rows = {table: [self.rows[table][key] for t, key in self.changed if t == table and key in self.rows[table]] for table in TABLES}
        gone = {table: [key for t, key in self.changed if t == table and key >= 0 and key not in self.rows[table]] for table in TABLES}
        spans = self.spans + [
            (master, row[column], self.since.get((table, key, column), -1), _NEVER)
            for table in (ORDERS, ADVANCES) for key, row in self.rows[table].items()
            for column, master in MASTERS.items() if row.get(column) is not None]
        return {"rows": {table: [json.dumps(row, default=str) for row in found] for table, found in rows.items()}, "gone": gone, "spans": spans, "added": self.added}


# Of each kind: the table that its target must be in, the reason for refusing an unknown target (None: nothing to change), and what it does.
_KINDS = {
    "order.create": (None, None, Books.create),
    "order.update": (ORDERS, None, Books.replace_order),
    "ledger.order.update": (ORDERS, None, Books.reprice_order),
    "order.delete": (ORDERS, None, Books.delete_order),
    "dispatch.create": (None, None, Books.post_dispatch),
    "dispatch.update": (DISPATCHES, "unknown_dispatch", Books.amend_dispatch),
    "dispatch.delete": (DISPATCHES, None, Books.void_dispatch),
    "delivery.create": (None, None, Books.post_delivery),
    "delivery.update": (PROOFS, "unknown_proof", Books.amend_delivery),
    "delivery.delete": (PROOFS, None, Books.void_delivery),
    "payment.create": (None, None, Books.post_payment),
    "payment.update": (PAYMENTS, "unknown_payment", Books.amend_payment),
    "ledger.payment.update": (PAYMENTS, "unknown_payment", Books.amend_payment),
    "payment.delete": (PAYMENTS, None, Books.void_payment),
    "advance.create": (None, None, Books.create),
    "advance.update": (ADVANCES, None, Books.amend_advance),
    "advance.adjust": (None, None, Books.apply_advance),
    "advance.adjustment.delete": (None, None, Books.reverse_adjustment),
    "advance.delete": (None, None, Books.void_advance),
}
KINDS = tuple(_KINDS)


def open_books(row: dict) -> Books:
    return Books()


def take_turn(books: Books, row: dict) -> tuple[Books, dict]:
    """One row of a group's stream: first its rows of the tables, then its requests by seq, then its end."""
    out = {"component": row.get("component"), "request_id": row["request_id"], "outcome": None, "reason": None, "books": None}
    if row["kind"] in TABLES:
        stored = json.loads(row["row"], parse_float=Decimal)
        books.set(row["kind"], stored["id"], stored)
    elif row["kind"] == END:
        out["books"] = json.dumps(books.close(), default=str)
    else:
        out["outcome"], out["reason"] = books.answer(Request(row))
    return books, out
