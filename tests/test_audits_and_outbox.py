"""Audits, outboxes, approximate counts and the KPI sheet.

Rows built in these tests (dealers, phones, links) are made up.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from cashcycle.operators import audits, outbox, reports
from cashcycle.plans import dashboard
from cashcycle.sources import tables as S
from tests.conftest import data_dir
from tests.test_hand_worked import dealer, frame, order, tables

AS_OF = date(2026, 4, 1)


def test_duplicate_dealers_link_transitively(spark):
    rows = [
        dict(dealer(1, "Ram  Traders", phone="+91 98765 43210"), district="A"),
        dict(dealer(2, "Other", phone="919876543210"), district="B"),
        dict(dealer(3, " ram traders", phone="1111111111"), district="A"),
        dict(dealer(4, "Ram Traders", phone="2222222222"), district=None),
        dict(dealer(5, "Lonely", phone="12345"), district="A"),
        dict(dealer(6, "Lone", phone="12345"), district="A"),
    ]
    t = {"dealers": frame(spark, "dealers", rows)}
    got = {r["dealer_id"]: (r["cluster_id"], r["size"]) for r in audits.dealer_duplicate_clusters(t).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3)}


def test_proof_links(spark):
    proofs = [
        dict(id=1, order_id=1, image="a.jpg", proof_link="https://DRIVE.google.com/file/x", upload_date=datetime(2026, 1, 1)),
        dict(id=2, order_id=1, image="a.jpg", proof_link="https://docs.drive.google.com/x", upload_date=datetime(2026, 1, 1)),
        dict(id=3, order_id=1, image="b.jpg", proof_link="", upload_date=datetime(2026, 1, 1)),
        dict(id=4, order_id=1, image="", proof_link=None, upload_date=datetime(2026, 1, 1)),
        dict(id=5, order_id=1, image="", proof_link="https://drive.google.com.example.net/x", upload_date=datetime(2026, 1, 1)),
        dict(id=6, order_id=1, image="", proof_link="not a url", upload_date=datetime(2026, 1, 1)),
    ]
    t = {"delivery_proof": frame(spark, "delivery_proof", proofs)}
    got = {r["id"]: (r["url"], r["kind"]) for r in outbox.classify_proofs(t, "https://files.example.test").collect()}
    assert got == {
        1: ("https://DRIVE.google.com/file/x", "drive"),
        2: ("https://docs.drive.google.com/x", "drive"),
        3: ("https://files.example.test/uploads/b.jpg", "file"),
        4: (None, "none"),
        5: ("https://drive.google.com.example.net/x", "file"),
        6: ("not a url", "file"),
    }


def test_outbox_skips_blank_phones_and_prefixes_country_code(spark):
    t = tables(
        spark,
        dealer_orders=[order(1, dealer_id=1), order(2, dealer_id=2), order(3, dealer_id=3)],
        dealers=[dealer(1, phone="0000000001"), dealer(2, phone="9100000001"), dealer(3, phone="")],
    )
    got = {r["ref_id"]: r["to"] for r in outbox.notification_outbox(t).where(F.col("kind") == "order").collect()}
    assert got == {1: "910000000001", 2: "9100000001"}


def test_approximate_counts_stay_within_bounds(spark):
    t = S.load_tables(spark, data_dir("sf0.1"), ["dealer_orders"])
    o = t["dealer_orders"]
    exact = {
        r["month"]: (r["d"], r["od"])
        for r in o.groupBy(F.trunc(F.to_date("order_date"), "month").alias("month")).agg(
            F.countDistinct("dealer_id").alias("d"),
            F.countDistinct(F.when(F.col("outstanding") > 0, F.col("dealer_id"))).alias("od"),
        ).collect()
    }
    for r in reports.approx_dashboard_counts(t).collect():
        d, od = exact[r["month"]]
        assert abs(r["dealers"] - d) <= 0.05 * d
        assert abs(r["owing_dealers"] - od) <= 0.05 * max(od, 1)
    n = o.count()
    true = {r["dealer_id"]: r["c"] for r in o.groupBy("dealer_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    heavy = {r["dealer_id"]: r["est_orders"] for r in reports.approx_top_dealers(t).collect()}
    assert 1 in heavy
    for dealer_id, c in true.items():
        if c >= 0.01 * n:
            assert dealer_id in heavy
        if c < 0.009 * n:
            assert dealer_id not in heavy
    for dealer_id, est in heavy.items():
        assert abs(est - true[dealer_id]) <= 0.001 * n


def test_kpi_sheet_formats_the_dashboard_measures(spark):
    t = S.load_tables(spark, data_dir("sf0.01"))
    sheet = {r["label"]: r["value"] for r in dashboard.kpi_sheet(t, AS_OF).collect()}
    k = reports.dashboard_kpis(t, AS_OF).collect()[0]
    assert len(sheet) == 16
    assert sheet["Total Orders"].replace(",", "") == str(k["totalOrders"])
    sales = sheet["Total Sales"]
    assert sales.startswith("Rs ") and sales[3:].replace(",", "").rstrip("0").rstrip(".") == (
        format(k["totalSales"], "f").rstrip("0").rstrip(".")
    )


def test_constraint_audit_finds_planted_breaches(spark):
    t = tables(
        spark,
        dealers=[dealer(1), dict(dealer(1), party_type="pacs"), dict(dealer(2), phone="1" * 21)],
        dealer_orders=[order(1, dealer_id=9), dict(order(2), status=None)],
    )
    got = {(r["table_name"], r["id"], r["rule"]) for r in audits.check_constraints(t).collect()}
    assert ("dealers", 1, "primary_key") in got
    assert ("dealers", 1, "domain:party_type") in got
    assert ("dealers", 2, "length:phone") in got
    assert ("dealer_orders", 1, "foreign_key:dealer_id") in got
    assert ("dealer_orders", 2, "not_null:status") in got
    assert ("dealer_orders", 1, "foreign_key:product_id") in got


def test_constraint_audit_sorts_no_rows_by_their_references(spark):
    # A dealer with many orders would bring them all into one task.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = audits.check_constraints(tables(spark, dealers=[dealer(1)], dealer_orders=[order(1, dealer_id=1), order(2, dealer_id=9)]))
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        orphans = {(r["table_name"], r["id"]) for r in found.where("rule = 'foreign_key:dealer_id'").collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert orphans == {("dealer_orders", 2)}


def test_duplicate_clusters_match_union_find(spark):
    import re as _re

    from tests.sequential_model import load

    root = data_dir("sf0.1")
    dealers = load(root, "dealers")
    parent = {d["id"]: d["id"] for d in dealers}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first = {}
    for d in dealers:
        digits = _re.sub(r"\D", "", d["phone"] or "")
        keys = [("p", digits[-10:])] if len(digits) >= 10 else []
        if d["dealer_name"] is not None and d["district"] is not None:
            keys.append(("n", " ".join(d["dealer_name"].split()).lower(), d["district"]))
        for k in keys:
            if k in first:
                union(first[k], d["id"])
            else:
                first[k] = d["id"]
    groups = {}
    for d in dealers:
        groups.setdefault(find(d["id"]), []).append(d["id"])
    want = {i: (min(g), len(g)) for g in groups.values() if len(g) > 1 for i in g}
    t = S.load_tables(spark, root, ["dealers"])
    got = {r["dealer_id"]: (r["cluster_id"], r["size"]) for r in audits.dealer_duplicate_clusters(t).collect()}
    assert got == want and len(got) > 0
