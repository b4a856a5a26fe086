"""Reading and holding tables for the text operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcycle.functions.checkpoints import ensure_checkpoint_dir


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Several later steps can then read it without computing it again, and it
    outlives the loss of an executor.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = 200_000) -> DataFrame:
    """``df`` with a broadcast hint if it is counted to have at most ``rows`` (narrow) rows.

    A larger one is left to a shuffled join. ``df`` should be stored, since it is counted here.
    """
    return F.broadcast(df) if df.count() <= rows else df


def remainder(key: str, n: int) -> Column:
    """crc32 of the key's text modulo ``n``: a fixed way to deal rows into ``n`` parts."""
    return F.crc32(F.col(key).cast("string")) % n
