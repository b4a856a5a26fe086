"""Large batches, values beyond a column's range, repeated keys. All requests are made up for the tests."""

from __future__ import annotations

import json
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cashcycle.functions.numbering import number_rows
from cashcycle.functions.period import Period
from cashcycle.operators import masters, outbox, registers
from cashcycle.plans import jobs
from cashcycle.sources import tables as S

NOW = datetime(2026, 5, 1)
ROOT = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def requests(spark, rows):
    schema = S.read_table(spark, ROOT, "change_requests").schema
    return spark.createDataFrame([
        (f"r{i}", i, kind, None, body if isinstance(body, str) else json.dumps(body), NOW, "web") for i, (kind, body) in enumerate(rows)], schema)


def test_numbers_are_consecutive_whatever_columns_are_carried(spark):
    df = spark.range(200_000).select(F.xxhash64("id").alias("k"), F.repeat(F.lit("x"), 40).alias("payload"))
    out = number_rows(df, ["k"], "n", partitions=16)
    assert out.agg(F.count_distinct("n"), F.min("n"), F.max("n")).first() == (200_000, 1, 200_000)


def test_a_large_batch_gets_one_id_per_request_in_order(spark):
    log = S.read_table(spark, ROOT, "change_requests")
    raw = spark.range(60_000).select(
        F.concat(F.lit("r"), "id").alias("request_id"), F.col("id").alias("seq"), F.lit("transport.create").alias("kind"),
        F.lit(None).cast("long").alias("target_id"), F.format_string('{"transport_name": "carrier %d", "contact_person": "x", "mobile": "1"}', "id").alias("payload"),
        F.lit(NOW).cast(log.schema["received_at"].dataType).alias("received_at"), F.lit("web").alias("client"))
    t = {"transport": S.read_table(spark, ROOT, "transport")}
    batch = masters.ingest_transport(t, raw, NOW)
    top = t["transport"].agg(F.max("id")).first()[0]
    assert batch.outcome.agg(F.count_if(F.col("outcome") == "accepted"), F.count_distinct("id")).first() == (60_000, 60_000)
    assert batch.outcome.where(F.col("id") != F.col("seq") + top + 1).count() == 0
    added = batch.tables["transport"].upserts
    assert added.where(F.col("transport_name") != F.concat(F.lit("carrier "), F.col("id") - top - 1)).count() == 0


def test_lines_of_a_period_are_those_of_the_whole_ledger(spark):
    march = Period(month=3, year=2026)
    for job in (jobs.statement_lines_job, jobs.ledger_balance_job):
        day = F.to_date("day", "d/M/yyyy") if job is jobs.statement_lines_job else F.to_date("date")
        whole = job(spark, ROOT).where(day.between("2026-03-01", "2026-03-31"))
        part = job(spark, ROOT, period=march)
        assert part.count() == whole.count() > 0 and whole.exceptAll(part).count() == 0


def test_the_last_value_of_a_repeated_key_counts(spark):
    dealers = S.read_table(spark, ROOT, "dealers")
    raw = requests(spark, [("order.create", '{"dealer": "2", "dealer": " 1 "}')])
    assert [(r.token, r.dealer_id) for r in registers.resolve_dealer_tokens(raw, dealers).collect()] == [(" 1 ", 1)]


def test_a_drive_link_needs_a_scheme(spark):
    rows = [(1, "//drive.google.com/x", None), (2, "https://drive.google.com/x", None)]
    proofs = spark.createDataFrame(rows, "id long, proof_link string, image string")
    assert [r.kind for r in outbox.classify_proofs({"delivery_proof": proofs}, "http://h").orderBy("id").collect()] == ["file", "drive"]


@pytest.mark.parametrize("job", [jobs.settle_payments_job, jobs.settle_deliveries_job, jobs.recompute_order_state_job])
def test_settled_orders_are_written(spark, tmp_path, job):
    settled = job(spark, ROOT, out_root=str(tmp_path))
    written = spark.read.parquet(*(str(p) for p in tmp_path.rglob("dealer_orders.parquet")))
    state = [c for c in settled.columns if c != "id"]
    joined = written.alias("w").join(settled.alias("s"), "id")
    assert joined.count() == settled.count() == S.read_table(spark, ROOT, "dealer_orders").count()
    assert joined.where(~F.forall(F.array(*(F.col(f"w.{c}").eqNullSafe(F.col(f"s.{c}")) for c in state)), lambda x: x)).count() == 0


def test_reports_take_a_period_and_ledgers_a_dealer(spark):
    o = S.read_table(spark, ROOT, "dealer_orders").where("order_date >= '2025-03-01' AND order_date < '2025-04-01'")
    march = Period(month=3, year=2025)
    assert jobs.order_register_job(spark, ROOT, period=march).count() == o.count()
    assert jobs.dashboard_kpis_job(spark, ROOT, period=march).count() == 1
    one = jobs.ledger_balance_job(spark, ROOT, dealer_ids=[1])
    assert {r[0] for r in one.select("dealer_id").distinct().collect()} == {1}
    assert "dealer_id" in one._jdf.queryExecution().toString().split("PushedFilters", 1)[1]
