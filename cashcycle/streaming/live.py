"""Structured Streaming over the intake log.

The log is read as a file stream (new parquet files in a folder) with no
watermark: late and backdated requests all count. Each micro-batch is handled
in ``foreachBatch``:

1. its raw rows are appended to the accumulated log under ``log/batch_id=N``
   (written with overwrite, so replaying batch N after a failure is harmless);
2. the result is brought up to date: the live order state applies a batch on
   top of the previous version when all its requests come later in seq, and
   otherwise (and for the whole-table versions) recomputes from the snapshot
   and the accumulated log, so the result does not depend on how the stream
   was split into micro-batches, on requests arriving out of seq order, or on
   restarts;
3. the result is published under ``<output>/batch_id=N`` and marked complete
   only after every table of that version is written.

The streaming checkpoint records which batches were committed, so a restarted
query resumes after the last committed batch without reapplying any.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcycle.functions import batch as B
from cashcycle.operators import order_flow, queues, registers, reports
from cashcycle.plans import dashboard
from cashcycle.plans.change_log import apply_change_log
from cashcycle.sources import schemas
from cashcycle.sources import tables as S


def work_root(spark: SparkSession, name: str) -> str:
    """A folder for stream state under the cluster's checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or the SparkContext's
    checkpoint folder). Only a local-mode session without either gets a new
    private temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder for streaming state")
        base = B.ensure_checkpoint_dir(spark)
    return os.path.join(base.replace("file:", "", 1) if base.startswith("file:/") else base, name)


def log_stream(spark: SparkSession, source_dir: str, glob: str = "*.parquet", files_per_batch: int | None = None):
    reader = spark.readStream.schema(schemas.schema("change_requests")).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _accumulated(spark: SparkSession, work: str, upto: int) -> DataFrame:
    log = spark.read.schema(schemas.schema("change_requests").add("batch_id", "long")).parquet(f"{work}/log")
    return log.where(F.col("batch_id") <= upto).drop("batch_id")


def run_stream(
    spark: SparkSession,
    source_dir: str,
    work: str,
    publish: Callable[[DataFrame, int], None],
    glob: str = "*.parquet",
    files_per_batch: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the log stream; ``publish(accumulated_log, batch_id)`` runs once per micro-batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{work}/log/batch_id={batch_id}")
        publish(_accumulated(spark, work, batch_id), batch_id)

    writer = log_stream(spark, source_dir, glob, files_per_batch).writeStream.foreachBatch(handle).option(
        "checkpointLocation", f"{work}/checkpoint"
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def latest_version(spark: SparkSession, out_dir: str, below: int | None = None) -> str | None:
    """The newest published ``batch_id=N`` folder under ``out_dir`` (with N < ``below`` if given)."""
    try:
        marks = spark.read.text(f"{out_dir}/batch_id=*/{S.PUBLISHED_MARKER}").select(
            F.regexp_extract(F.input_file_name(), r"batch_id=(\d+)", 1).cast("long").alias("b")
        )
        if below is not None:
            marks = marks.where(F.col("b") < below)
        top = marks.agg(F.max("b")).first()[0]
    except AnalysisException as error:
        if S.is_missing(error):
            return None
        raise
    return None if top is None else f"{out_dir}/batch_id={top}"


# ----------------------------------------------------------------- queries


_FLOW_TABLES = ("dealer_orders", "dispatch", "delivery_proof", "payments")


def _flow_requests(log: DataFrame) -> DataFrame:
    return log.where(F.col("kind").isin(*order_flow.FLOW_KINDS))


def _publish_flow(spark, version: str, tables: dict[str, DataFrame], rejected: DataFrame, seq_top) -> None:
    state = tables["dealer_orders"].select("id", *[n for n, _ in order_flow._STATE])
    out = {f"new_{name}": df for name, df in tables.items()}
    out.update({"order_state": state, "rejected": rejected,
                "progress": spark.createDataFrame([(seq_top,)], "max_seq long")})
    S.publish_tables(spark, out, version)


def live_order_state(
    spark: SparkSession, snapshot_root: str, source_dir: str, work: str, now: datetime, glob: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep order state current from the streamed log; return the latest published state.

    Each published version carries the rows the stream has added or changed so
    far in the four tables it touches. When a micro-batch only brings requests
    later in seq than everything applied before, it is applied on top of the
    previous version (the work grows with the batch). A batch holding an earlier
    seq is recomputed from the snapshot and the whole accumulated log, since an
    earlier booking moves the ids of later ones.
    """
    t = S.load_tables(spark, snapshot_root)

    def full(log: DataFrame, version: str) -> None:
        res = order_flow.order_flow(t, log, now)
        tables = {name: res.tables[name].upserts for name in _FLOW_TABLES}
        top = _flow_requests(log).agg(F.max("seq")).first()[0]
        _publish_flow(spark, version, tables, res.rejected, top)

    def publish(log: DataFrame, batch_id: int) -> None:
        version = f"{work}/state/batch_id={batch_id}"
        prev = latest_version(spark, f"{work}/state", below=batch_id)
        if prev is None:
            full(log, version)
            return
        batch = spark.read.schema(schemas.schema("change_requests")).parquet(f"{work}/log/batch_id={batch_id}")
        seen = _accumulated(spark, work, batch_id - 1).select("request_id").distinct() if batch_id > 0 else None
        fresh = _flow_requests(batch)
        if seen is not None:
            fresh = fresh.join(seen, "request_id", "left_anti")
        prev_top = spark.read.parquet(S.table_path(prev, "progress")).first()[0]
        low = fresh.agg(F.min("seq"), F.max("seq")).first()
        if low[0] is None:
            # nothing new for these kinds: carry the previous version forward
            tables = {name: spark.read.parquet(S.table_path(prev, f"new_{name}")) for name in _FLOW_TABLES}
            rejected = spark.read.parquet(S.table_path(prev, "rejected"))
            _publish_flow(spark, version, tables, rejected, prev_top)
            return
        if prev_top is not None and low[0] <= prev_top:
            full(log, version)
            return
        added = {name: spark.read.parquet(S.table_path(prev, f"new_{name}")) for name in _FLOW_TABLES}
        view = dict(t)
        for name in _FLOW_TABLES:
            view[name] = B.upserted(t[name], added[name]).frame()
        res = order_flow.order_flow(view, fresh, now)
        tables = {}
        for name in _FLOW_TABLES:
            new = res.tables[name].upserts
            kept = added[name].join(new.select(F.col("id").alias("_n")), F.col("id") == F.col("_n"), "left_anti")
            tables[name] = kept.unionByName(new)
        rejected = spark.read.parquet(S.table_path(prev, "rejected")).unionByName(res.rejected)
        _publish_flow(spark, version, tables, rejected, low[1] if prev_top is None else max(prev_top, low[1]))

    run_stream(spark, source_dir, work, publish, glob, files_per_batch).awaitTermination()
    version = latest_version(spark, f"{work}/state")
    if version is None:
        return spark.createDataFrame([], order_flow._OUT).drop("request_id", "_ok").withColumn(
            "id", F.lit(None).cast("bigint")
        )
    return spark.read.parquet(S.table_path(version, "order_state"))


# What the screens show, each made from a version's tables and the day.
REPORTS: dict[str, Callable[[dict[str, DataFrame], object], DataFrame]] = {
    "dashboard": dashboard.dashboard,
    "dashboard_kpis": reports.dashboard_kpis,
    "pending_orders": queues.pending_orders,
    "pending_totals": queues.pending_totals,
    "order_register": lambda t, as_of: registers.order_register(t),
    "payment_register": lambda t, as_of: registers.payment_register(t),
    "dispatch_register": lambda t, as_of: registers.dispatch_register(t),
    "delivery_register": lambda t, as_of: registers.delivery_register(t),
    "advance_register": lambda t, as_of: registers.advance_register(t),
}


def apply_change_stream(
    spark: SparkSession, snapshot_root: str, source_dir: str, work: str, now: datetime, glob: str = "*.parquet",
    files_per_batch: int | None = None, reports_too: bool = False, as_of=None,
) -> DataFrame:
    """Publish a consistent version of the ten tables (and a quarantine) per micro-batch.

    With ``reports_too`` each version also carries the refreshed dashboard,
    pending queue and registers (``REPORTS``) computed from its tables. Returns
    one row per table of the latest version with its row count.
    """
    t = S.load_tables(spark, snapshot_root)

    def publish(log: DataFrame, batch_id: int) -> None:
        res = apply_change_log(t, log, now)
        tables = res.frames()
        out = tables | {"quarantine": res.rejected}
        if reports_too:
            out |= {name: report(tables, as_of) for name, report in REPORTS.items()}
        S.publish_tables(spark, out, f"{work}/tables/batch_id={batch_id}")

    run_stream(spark, source_dir, work, publish, glob, files_per_batch).awaitTermination()
    version = latest_version(spark, f"{work}/tables")
    names = list(schemas.BUSINESS_TABLES) + ["quarantine"] + (list(REPORTS) if reports_too else [])
    if version is None:
        return spark.createDataFrame([], "table_name string, rows bigint")
    parts = [
        spark.read.parquet(S.table_path(version, n)).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(n).alias("table_name"), "rows"
        )
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
