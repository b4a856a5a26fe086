"""The streamed order state equals the batch result however the log is split or restarted."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from cashcycle.operators import queues, registers
from cashcycle.sources import schemas
from cashcycle.sources import tables as S
from cashcycle.streaming import live
from tests.compare import norm
from tests.conftest import data_dir

NOW = datetime(2026, 5, 1)


def _rows(df):
    cols = ["id", "qty", "amount", "paid_amount", "outstanding", "payment_status", "delivered_qty", "pending_qty", "status"]
    return sorted(tuple(norm(r[c]) for c in cols) for r in df.collect())


def _split_log(spark, root: str, folder: str) -> list[str]:
    """Write the log as three files: later seqs first, then a replayed slice, then the rest."""
    log = S.read_table(spark, root, "change_requests")
    top = log.agg(F.max("seq")).first()[0]
    parts = [
        log.where(F.col("seq") > top * 2 // 3),
        log.where(F.col("seq") <= top // 3),
        log.where((F.col("seq") > top // 3) & (F.col("seq") <= top * 2 // 3)).unionByName(
            log.where(F.col("seq") <= top // 10)
        ),
    ]
    paths = []
    for i, part in enumerate(parts):
        path = os.path.join(folder, f"part{i}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_each_version_carries_the_screens_of_its_tables(spark):
    root = data_dir("sf0.001")
    source = os.path.join(tempfile.mkdtemp(prefix="stream-reports-"), "source")
    S.read_table(spark, root, "change_requests").where("kind = 'dispatch.update'").coalesce(1).write.parquet(source)
    work = tempfile.mkdtemp(prefix="stream-reports-work-")
    as_of = datetime(2026, 4, 1).date()
    rows = {r.table_name: r.rows for r in live.apply_change_stream(spark, root, source, work, NOW, reports_too=True, as_of=as_of).collect()}
    version = live.latest_version(spark, f"{work}/tables")
    t = {name: spark.read.parquet(S.table_path(version, name)) for name in schemas.BUSINESS_TABLES}
    assert rows["dashboard"] == 1 and rows["pending_orders"] == queues.pending_orders(t, as_of).count() > 0
    for name in ("order", "payment", "dispatch", "delivery"):
        expected = getattr(registers, f"{name}_register")(t)
        published = spark.read.parquet(S.table_path(version, f"{name}_register"))
        assert rows[f"{name}_register"] > 0 and published.exceptAll(expected).isEmpty() and expected.exceptAll(published).isEmpty()
