"""A corpus pipeline: the documents table made ready for training, stage by stage.

Each stage takes (spark, docs, root) and returns the documents that it keeps;
``root`` is the folder that also holds the benchmark. The last stage adds
``times``, how often a training run should read each document.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cashcycle.functions.checkpoints import ensure_checkpoint_dir
from cashcycle.llm import contamination, languages, lines, mixing, near_duplicates
from cashcycle.llm.tables import read


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in which a language is recognised."""
    return languages.keep_identified(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the lines that many sources carry."""
    return lines.drop_spread_lines(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.keep_one_of_each(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return contamination.drop_contaminated(docs, read(spark, root, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that a mix of the sources takes, each with the number of times."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("language", identify_language),
    ("boilerplate lines", remove_boilerplate),
    ("near copies", remove_near_copies),
    ("benchmark passages", remove_contaminated),
    ("source mix", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in turn over the documents; each result is written to the shared checkpoint folder and read again."""
    docs = read(spark, root, "documents")
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
