"""Shared plumbing for change batches.

A change batch takes the snapshot tables and the requests of one kind and
returns three things: one outcome row per request, the tables it changed, and
the rejected requests with a reason. The result equals applying the requests
one at a time in ``seq`` order, but is computed for all keys at once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcycle.functions.checkpoints import ensure_checkpoint_dir, materialize
from cashcycle.functions.numbering import number_rows
from cashcycle.functions.rules import ts_lit
from cashcycle.sources import changes as C
from cashcycle.sources import tables as S


@dataclass
class Delta:
    """A table's change: rows added or replaced (by id) and ids removed, over a base table.

    Batches describe what they change rather than rewriting whole tables, so a
    chain of batches carries only the small deltas; ``frame()`` gives the full
    table when it is needed.
    """

    base: DataFrame
    upserts: DataFrame | None = None
    removed: DataFrame | None = None

    def frame(self) -> DataFrame:
        out = self.base
        gone = None
        if self.upserts is not None:
            gone = self.upserts.select(F.col("id").alias("_gone"))
        if self.removed is not None:
            ids = self.removed.select(F.col("id").alias("_gone"))
            gone = ids if gone is None else gone.unionByName(ids)
        if gone is not None:
            out = out.join(gone, out["id"] == F.col("_gone"), "left_anti")
        if self.upserts is not None:
            rows = self.upserts.select(*self.base.columns)
            if self.removed is not None:
                rows = rows.join(self.removed.select(F.col("id").alias("_rm")), rows["id"] == F.col("_rm"), "left_anti")
            out = out.unionByName(rows)
        return out

    def changes(self) -> DataFrame:
        """Only what changes: new or replacing rows, and ids marked ``_removed`` whose other columns are NULL."""
        none = self.base.sparkSession.createDataFrame([], self.base.schema)
        rows = none if self.upserts is None else self.upserts.select(*self.base.columns)
        if self.removed is None:
            return rows.withColumn("_removed", F.lit(False))
        gone = self.removed.select(F.col("id").cast("long").alias("id")).where("id IS NOT NULL").distinct()
        kept = rows.join(gone.withColumnRenamed("id", "_rm"), F.col("id") == F.col("_rm"), "left_anti")
        return kept.withColumn("_removed", F.lit(False)).unionByName(gone.withColumn("_removed", F.lit(True)), allowMissingColumns=True)


@dataclass
class ChangeBatch:
    outcome: DataFrame
    tables: dict[str, Delta] = field(default_factory=dict)
    rejected: DataFrame | None = None

    def frames(self) -> dict[str, DataFrame]:
        """The changed tables in full."""
        return {name: d.frame() for name, d in self.tables.items()}


def requests_of(raw: DataFrame, *kinds: str) -> DataFrame:
    """Parsed requests of the given kinds, one per request_id.

    ``raw`` is either the intake log as stored or a log already parsed by
    ``parse_change_requests`` (recognized by its ``fields`` column), which lets a
    chain of batches parse the log once.
    """
    if "fields" in raw.columns:
        return raw.where(F.col("kind").isin(*kinds))
    return materialize(C.parse_change_requests(raw, tuple(kinds)))


def refuse_overflows(
    requests: DataFrame, settle: Callable[[DataFrame], tuple[DataFrame, DataFrame]], beyond: Column, reason: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Requests, accepted ones and settled orders, without requests whose result leaves its column's range.

    ``settle`` takes the requests, those without a ``reason`` being accepted,
    and returns the accepted ones and a row per accepted request with its
    order's figures. A refused request does not count for later ones, so the
    first that is ``beyond`` is refused and the rest is settled again, until all fit.
    """
    while True:
        accepted, settled = settle(requests)
        settled = materialize(settled)
        first = settled.where(beyond).orderBy("seq").select("request_id").limit(1).collect()
        if not first:
            return requests, accepted, settled
        requests = requests.withColumn("reason", F.when(F.col("request_id") == first[0][0], F.lit(reason)).otherwise(F.col("reason")))


def rejects(typed: DataFrame, reason: str = "reason") -> DataFrame:
    """Rejected requests with their raw payload and reason."""
    return typed.where(F.col("outcome") == "rejected").select(
        "request_id", "seq", "kind", "payload", F.col(reason).alias("reason")
    )


def outcome_of(reason: Column, ok: str = "accepted", bad: str = "rejected") -> Column:
    return F.when(reason.isNull(), F.lit(ok)).otherwise(F.lit(bad))


def with_new_ids(accepted: DataFrame, table: DataFrame, name: str = "id") -> DataFrame:
    """Give accepted requests ids max(existing id) + 1, + 2, ... in seq order.

    The existing maximum is one aggregate row; the numbering is distributed
    (see ``number_rows``). Since that reads the requests several times, they are
    checked and written once before.
    """
    top = table.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max_id"))
    numbered = number_rows(materialize(accepted), ["seq"], name="_rank_in_batch")
    new_id = (F.col("_max_id") + F.col("_rank_in_batch")).cast("bigint")
    return numbered.crossJoin(F.broadcast(top)).withColumn(name, new_id).drop("_rank_in_batch", "_max_id")


def append_rows(table: DataFrame, rows: DataFrame, now) -> Delta:
    """New rows for ``table``: ids continue the table's highest id in ``seq`` order.

    ``created_at`` is stamped with ``now`` where the table has that column and
    the row has none; columns the rows lack are NULL.
    """
    numbered = with_new_ids(rows, table)
    cols = []
    for field in table.schema.fields:
        if field.name == "created_at":
            value = F.coalesce(F.col("created_at"), ts_lit(now)) if "created_at" in rows.columns else ts_lit(now)
        elif field.name in numbered.columns:
            value = F.col(field.name)
        else:
            value = F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return upserted(table, numbered.select(*cols))


def upserted(table: DataFrame, rows: DataFrame) -> Delta:
    """New or replacing rows (full rows, matched by id)."""
    return Delta(table, upserts=rows.select(*table.columns))


def removed(table: DataFrame, ids: DataFrame, col: str = "id") -> Delta:
    """Rows whose id appears in ``ids[col]`` are removed."""
    return Delta(table, removed=ids.select(F.col(col).cast("bigint").alias("id")))


def of_orders(t: dict[str, DataFrame], order_ids: list[int] | None) -> dict[str, DataFrame]:
    """The tables with only the rows of the named orders, or as they are for None; the filters reach the scans."""
    if order_ids is None:
        return t
    return {name: df.where(F.col("id" if name == "dealer_orders" else "order_id").isin(list(order_ids)))
            if name == "dealer_orders" or "order_id" in df.columns else df for name, df in t.items()}


def publish_batch(spark: SparkSession, batch: ChangeBatch, base: str, out_root: str, label: str) -> str:
    """Write the changes of the tables, the outcomes and the rejects as one published version over ``base``.

    What is written follows the batch, not the size of its tables;
    ``sources.tables.read_current`` reads a table as the batch leaves it.
    """
    out = {"outcome": batch.outcome}
    if batch.rejected is not None:
        out["rejected"] = batch.rejected
    changes = {name: delta.changes() for name, delta in batch.tables.items()}
    return S.publish_tables(spark, out, S.new_version_path(out_root, label), changes, base)


def null(dtype: str) -> Column:
    return F.lit(None).cast(dtype)


def longer_than(c: Column, n: int) -> Column:
    return F.coalesce(F.length(c) > F.lit(n), F.lit(False))
