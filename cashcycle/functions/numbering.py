"""Consecutive 1-based numbering of a whole DataFrame in a total order.

A window with ``orderBy`` and no ``partitionBy`` would move every row into one
task. Instead the rows are range-partitioned on the sort key, each range is
numbered locally, and each range's offset is the running total of the sizes of
the ranges before it. The size table has one row per range partition, so it is
bounded by the partition count and safe to broadcast. Range boundaries come
from a sample, so the ranged rows are written once before positions and sizes
are taken from them; two reads of the unwritten frame could fall into
different ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashcycle.functions.checkpoints import materialize


def number_rows(df: DataFrame, order: list, name: str = "row_no", start: int = 1, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start, start + 1, ... following ``order`` (a total order).

    ``order`` holds column names or sort expressions; ties must not occur, or
    their relative numbering is arbitrary.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = materialize(df.repartitionByRange(n, *order_cols).withColumn("_range", F.spark_partition_id()))
    local = ranged.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_range").orderBy(*order_cols))
    )
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_range",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_range")
        .withColumn(name, (F.col("_offset") + F.col("_pos") + F.lit(start - 1)).cast("bigint"))
        .drop("_range", "_pos", "_offset")
    )
