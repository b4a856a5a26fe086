"""Hand-worked cases for boundaries and business traps, on small rows built here.

All rows below (dealers, orders, requests and their payloads) are made up for
these tests.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from cashcycle.functions import text as X
from cashcycle.functions.period import Period
from cashcycle.operators import advances, ledger, outbox, queues, registers, reports
from cashcycle.sources import changes as C
from cashcycle.sources import schemas

AS_OF = date(2026, 4, 1)
NOW = datetime(2026, 5, 1)
D = Decimal


def frame(spark, table, rows):
    names = schemas.column_names(table)
    full = [tuple(r.get(c) for c in names) for r in rows]
    return spark.createDataFrame(full, schemas.schema(table))


def tables(spark, **rows):
    return {name: frame(spark, name, rows.get(name, [])) for name in schemas.BUSINESS_TABLES}


def order(i, **kw):
    base = dict(id=i, order_date=datetime(2026, 1, 1), dealer_id=1, product_id=1, qty=10, rate=D("100.00"),
                amount=D("1000.00"), payment_type="CREDIT", paid_amount=D("0.00"), outstanding=D("0.00"),
                status="PENDING")
    base.update(kw)
    return base


def dealer(i, name="Dealer", party="PACS", phone="9000000000"):
    return dict(id=i, dealer_name=name, party_type=party, phone=phone, address="Somewhere")


def requests(spark, rows):
    data = [(f"r{seq}", seq, kind, target, payload, datetime(2026, 4, 2), "web") for seq, kind, target, payload in rows]
    return spark.createDataFrame(data, schemas.schema("change_requests"))


def test_ageing_buckets(spark):
    owed = [(-1, 1), (30, 2), (31, 4), (60, 8), (61, 16), (90, 32), (91, 64)]
    rows = [order(i, order_date=datetime(2026, 4, 1) - timedelta(days=age), outstanding=D(v))
            for i, (age, v) in enumerate(owed, start=1)]
    t = tables(spark, dealer_orders=rows, dealers=[dealer(1)])
    r = reports.recovery_aging(t, AS_OF).collect()[0]
    assert (r["0_30"], r["31_60"], r["61_90"], r["90_plus"], r["total"]) == (3, 12, 48, 64, 127)


def test_dashboard_boundaries(spark):
    rows = [order(1, status="DISPATCHED", pending_qty=0, outstanding=D("100.00"), recovery_due_date=AS_OF)]
    k = reports.dashboard_kpis(tables(spark, dealer_orders=rows), AS_OF).collect()[0]
    assert (k["deliveredOrders"], k["overdueOutstanding"], k["overdueDealers"], k["reminderReady"]) == (1, 0, 1, 1)


def test_empty_dashboard_is_zero(spark):
    k = reports.dashboard_kpis(tables(spark), AS_OF).collect()[0]
    assert all(v == 0 for v in k.asDict().values())


def test_incentive_rates_and_rounding(spark):
    rows = [order(1, dealer_id=1, amount=D("1000.00")), order(2, dealer_id=2, amount=D("1000.00"))]
    t = tables(spark, dealer_orders=rows, dealers=[dealer(1, "A"), dealer(2, "B", "NON_PACS")])
    got = {r["party_name"]: (r["deducted_amount"], r["incentive"]) for r in reports.incentive_sheet(t, 2).collect()}
    assert got == {"A": (D("225.00"), D("15.50")), "B": (D("125.00"), D("17.50"))}
    got3 = {r["party_name"]: r["incentive"] for r in reports.incentive_sheet(t, 3).collect()}
    assert got3["B"] == D("26.25")
    got5 = {r["party_name"]: (r["incentive"], r["incentive_percent"]) for r in reports.incentive_sheet(t, 5).collect()}
    assert got5["A"] == (D("15.50"), 2)
    small = [order(1, amount=D("10.00")), order(2, dealer_id=2, amount=D("0.30"))]
    t2 = tables(spark, dealer_orders=small, dealers=[dealer(1, "A"), dealer(2, "B")])
    assert {r["party_name"]: r["incentive"] for r in reports.incentive_sheet(t2, 2).collect()} == {"A": D("0.16")}


def test_rep_incentive_totals_cover_top_ten(spark):
    rows = [order(i, employee_id=i, amount=D("1000.00")) for i in range(1, 12)]
    emps = [dict(id=i, name=f"Rep {i:02d}", mobile="1", designation="RDM") for i in range(1, 12)]
    t = tables(spark, dealer_orders=rows, employees=emps, dealers=[dealer(1)])
    top = reports.top_rep_incentives(t).collect()
    assert len(top) == 10 and sum(r["total_incentive"] for r in top) == D("155.00")


def test_same_name_dealers_merge_in_top_list_not_in_ageing(spark):
    rows = [order(1, dealer_id=1, outstanding=D("10.00")), order(2, dealer_id=2, outstanding=D("20.00"))]
    t = tables(spark, dealer_orders=rows, dealers=[dealer(1, "Same"), dealer(2, "Same")])
    assert [(r["dealer_name"], r["total_due"]) for r in reports.top_overdue_dealers(t, AS_OF).collect()] == [
        ("Same", D("30.00"))
    ]
    assert reports.recovery_aging(t, AS_OF).count() == 2


def _ledger_tables(spark):
    rows = [order(1, order_date=datetime(2026, 1, 10), amount=D("1000.00")),
            order(2, order_date=datetime(2026, 2, 1), amount=D("500.00"))]
    pays = [dict(id=1, order_id=1, amount=D("400.00"), date=datetime(2026, 2, 1)),
            dict(id=2, order_id=1, amount=D("600.00"), date=datetime(2026, 3, 5))]
    return tables(spark, dealer_orders=rows, payments=pays, dealers=[dealer(1)])


def test_running_balance(spark):
    bal = ledger.ledger_balance(_ledger_tables(spark)).orderBy("date", "type", "ref_id").collect()
    assert [r["balance"] for r in bal] == [D("1000.00"), D("1500.00"), D("1100.00"), D("500.00")]


def test_statement_lines_of_odd_rows(spark):
    """Missing texts print as dashes; a product that is listed twice gives each of its entries twice, as in the ledger's entries."""
    t = tables(
        spark, dealers=[dealer(1)], products=[dict(id=1, name="", product_code="P1"), dict(id=2, name="Two"), dict(id=2, name="Two")],
        dealer_orders=[order(1, qty=None, notes=""), order(2, order_date=datetime(2026, 1, 3), product_id=2, dealer_id=None, rate=None)],
        payments=[dict(id=5, order_id=1, amount=D("0.00"), date=datetime(2026, 1, 2), mode="", reference_no="R5"),
                  dict(id=6, order_id=None, amount=D("9.00"), date=datetime(2026, 1, 2))])
    found = [tuple(r) for r in ledger.statement_lines(t).orderBy("type", "ref_id", "balance").collect()]
    assert found == [
        (1, "ORDER", 1, "1/1/2026", "P1 -", "0", "Rs 100.00", "- / -", "Rs 1000.00", "-", "Rs 1000.00", "-"),
        (None, "ORDER", 2, "3/1/2026", "Two", "10", None, "- / -", "Rs 1000.00", "-", "Rs 1000.00", "-"),
        (None, "ORDER", 2, "3/1/2026", "Two", "10", None, "- / -", "Rs 1000.00", "-", "Rs 2000.00", "-"),
        (1, "PAYMENT", 5, "2/1/2026", "- / R5", "-", "-", "- / -", "-", "-", "Rs 1000.00", "- / Ref: R5"),
    ]


def test_statement_filters_after_the_balance(spark):
    t = _ledger_tables(spark)
    feb = ledger.ledger_statement(t, Period(month=2, year=2026)).collect()[0]
    assert (feb["total_debit"], feb["total_credit"], feb["closing_balance"]) == (500, 400, 1100)
    apr = ledger.ledger_statement(t, Period(month=4, year=2026)).collect()[0]
    assert (apr["total_debit"], apr["total_credit"], apr["closing_balance"]) == (0, 0, 0)


def test_pending_counts_zero_dispatch_as_one_bag(spark):
    rows = [order(1, qty=10, rate=D("50.00"), amount=D("500.00"))]
    disp = [dict(id=1, order_id=1, dispatch_qty=4, transport_name="X", dispatch_date=NOW),
            dict(id=2, order_id=1, dispatch_qty=0, transport_name="X", dispatch_date=NOW)]
    q = queues.pending_orders(tables(spark, dealer_orders=rows, dispatch=disp), AS_OF).collect()[0]
    assert (q["dispatched_qty"], q["pending_qty"], q["pending_amount"]) == (5, 5, D("250.00"))


def test_advance_balance_counts_each_advance_once(spark):
    adv = [dict(id=1, dealer_id=1, amount=D("1000.00"), payment_date=NOW)]
    adj = [dict(id=1, advance_payment_id=1, order_id=1, adjusted_amount=D("300.00"), adjustment_date=NOW),
           dict(id=2, advance_payment_id=1, order_id=1, adjusted_amount=D("200.00"), adjustment_date=NOW)]
    t = tables(spark, advance_payments=adv, advance_payment_adjustments=adj, dealers=[dealer(1)])
    r = reports.advance_balances(t).collect()[0]
    assert (r["total_advance"], r["available_balance"]) == (D("1000.00"), D("500.00"))


def test_advance_requests_use_signed_total(spark):
    adv = [dict(id=1, dealer_id=1, amount=D("1000.00"), payment_date=NOW)]
    t = tables(spark, advance_payments=adv, dealer_orders=[order(1)])
    raw = requests(spark, [
        (1, "advance.adjust", 1, '{"order_id": 1, "adjusted_amount": 600}'),
        (2, "advance.adjust", 1, '{"order_id": 1, "adjusted_amount": "600.00"}'),
        (3, "advance.adjust", 1, '{"order_id": 1, "adjusted_amount": 400}'),
    ])
    out = {r["seq"]: r["outcome"] for r in advances.apply_advances(t, raw, NOW).outcome.collect()}
    assert out == {1: "accepted", 2: "rejected", 3: "accepted"}


def test_employee_codes(spark):
    emps = [dict(id=1234, name="R", mobile="1", designation="RDM"), dict(id=7, name="S", mobile="1", designation="RDM")]
    t = tables(spark, employees=emps, dealer_orders=[order(1, employee_id=1234)], dealers=[dealer(1)])
    codes = {r["id"]: r["display_code"] for r in registers.employee_list(t).collect()}
    assert codes == {1234: "Emp1234", 7: "Emp007"}
    assert reports.incentive_sheet(t, 2).collect()[0]["employee_code"] == "Emp123"


def test_dealer_tokens(spark):
    dealers = frame(spark, "dealers", [dict(dealer(2), dealer_code="7"), dealer(7)])
    reqs = spark.createDataFrame([("a", " 7 "), ("b", " DEAL7 "), ("c", ""), ("d", "x9")], "request_id string, token string")
    got = {r["request_id"]: r["dealer_id"] for r in registers.resolve_dealers(reqs, dealers).collect()}
    assert got == {"a": 2, "b": 7, "c": None, "d": None}


def test_overdue_days_round_up_from_midnight(spark):
    t = tables(spark, dealer_orders=[order(1, recovery_due_date=date(2026, 6, 1)), order(2)])
    at_midnight = {r["id"]: r["overdue_days"] for r in outbox.overdue_days(t, datetime(2026, 6, 1)).collect()}
    at_nine = {r["id"]: r["overdue_days"] for r in outbox.overdue_days(t, datetime(2026, 6, 1, 9)).collect()}
    assert at_midnight == {1: 0, 2: 0} and at_nine == {1: 1, 2: 0}


def test_chat_recipients_and_links(spark):
    df = spark.createDataFrame([("0000000001",), ("9100000001",)], "p string")
    got = [r[0] for r in df.select(X.chat_recipient(F.col("p"))).collect()]
    assert got == ["910000000001", "9100000001"]
    link = spark.range(1).select(X.chat_link(F.lit("91"), F.lit("a b!~*()'+é"))).first()[0]
    assert link == "https://wa.me/91?text=a%20b!~*()'%2B%C3%A9"


def test_indian_grouping(spark):
    df = spark.createDataFrame([(D("12345678.90"),), (D("1500.50"),), (D("-1234.00"),), (D("999.00"),)], "v decimal(20,2)")
    assert [r[0] for r in df.select(X.indian_number(F.col("v"))).collect()] == [
        "1,23,45,678.9", "1,500.5", "-1,234", "999"
    ]


def test_payload_parsing(spark):
    raw = requests(spark, [
        (1, "order.create", None, '{"a": 1234.5, "b": "  x y ", "c": null, "d": "", "a2": true, "k": 1, "k": 2}'),
        (2, "order.create", None, '[1, 2]'),
        (3, "order.create", None, '{"truncated": '),
        (4, "bogus.kind", None, '{}'),
    ])
    got = {r["seq"]: (r["valid"], r["fields"]) for r in C.parse_change_requests(raw).collect()}
    assert got[1] == (True, {"a": "1234.5", "b": "x y", "c": None, "d": None, "a2": "true", "k": "2"})
    assert got[2] == (False, None) and got[3] == (False, None) and got[4] == (False, None)


def test_json_export_keeps_null_fields(spark, tmp_path):
    from cashcycle.sources.tables import export_json

    df = spark.createDataFrame([(1, None)], "id bigint, note string")
    export_json(df, str(tmp_path / "out"))
    text = "".join(p.read_text() for p in (tmp_path / "out").glob("part-*"))
    assert '"note":null' in text


def test_append_rows_continue_ids_in_seq_order(spark):
    from cashcycle.functions.batch import append_rows

    carriers = frame(spark, "transport", [dict(id=40, transport_name="A", contact_person="P", mobile="1")])
    rows = spark.createDataFrame(
        [(7, "C", "R", "3"), (5, "B", "Q", "2")], "seq long, transport_name string, contact_person string, mobile string"
    )
    out = append_rows(carriers, rows, NOW).frame().orderBy("id").collect()
    assert [(r["id"], r["transport_name"], r["created_at"]) for r in out] == [
        (40, "A", None), (41, "B", NOW), (42, "C", NOW)
    ]


def test_numbering_splits_a_single_hot_date(spark):
    from cashcycle.functions.numbering import number_rows

    # every row shares one date, so only the id orders them
    df = spark.range(0, 5000).select(F.lit(datetime(2026, 1, 1)).alias("order_date"), (F.col("id") * 7 % 5000).alias("id"))
    out = number_rows(df, ["order_date", "id"], name="serial_no", partitions=8)
    rows = out.select("id", "serial_no").collect()
    assert sorted((r["id"], r["serial_no"]) for r in rows) == [(i, i + 1) for i in range(5000)]
