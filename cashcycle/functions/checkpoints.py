"""Intermediates kept in the session's shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local-mode session without one gets a private folder.

    Long chains of batches cut their lineage there. On a cluster the folder
    must be a shared one named by ``spark.checkpoint.dir``.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cashcycle-checkpoints-"))
    else:
        raise ValueError("set spark.checkpoint.dir to a shared folder")
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage of a small intermediate used by several outputs.

    The frame is written once to the session's checkpoint folder (surviving
    executor loss) instead of being recomputed by every output that reads it,
    and later plans start from that written copy.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
