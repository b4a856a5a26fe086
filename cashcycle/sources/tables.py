"""Typed scans of the business tables and the typed snapshot they publish.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of parts). It is
always read with its declared schema, so Spark never samples files to infer
types and the scan projects only the columns a plan uses.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cashcycle.sources import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema."""
    return spark.read.schema(schemas.schema(name)).parquet(table_path(root, name))


def load_tables(spark: SparkSession, root: str, names=schemas.BUSINESS_TABLES) -> dict[str, DataFrame]:
    """Lazy typed scans of the named tables, keyed by table name."""
    return {n: read_table(spark, root, n) for n in names}


class LayoutError(ValueError):
    """A stored table lacks a declared column or stores one with another type."""


def _same_type(stored: T.DataType, declared: T.DataType) -> bool:
    return stored.simpleString() == declared.simpleString()


def verify_layout(spark: SparkSession, root: str, name: str) -> None:
    """Compare a stored table's own schema (parquet footers only) with its layout."""
    stored = {f.name: f.dataType for f in spark.read.parquet(table_path(root, name)).schema.fields}
    problems = []
    for col in schemas.layout(name):
        if col.name not in stored:
            problems.append(f"missing column {col.name}")
        elif not _same_type(stored[col.name], col.dtype):
            problems.append(
                f"column {col.name} is {stored[col.name].simpleString()}, declared {col.dtype.simpleString()}"
            )
    if problems:
        raise LayoutError(f"{name}: " + "; ".join(problems))


def new_version_path(out_root: str, label: str = "snapshot") -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{out_root.rstrip('/')}/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


PUBLISHED_MARKER = "_published"


def publish_tables(
    spark: SparkSession, tables: dict[str, DataFrame], version_path: str,
    changes: dict[str, DataFrame] | None = None, base: str | None = None,
) -> str:
    """Write every table under ``version_path``, then mark the version published.

    Readers take a version only when its marker exists, so a failed or partial
    write is never seen: either all tables of the version are complete or the
    version does not count.

    ``changes`` are tables of which only changed rows are written: full rows
    that are new or replace those of their id, and rows with ``_removed`` set
    that take their id away. They apply to ``base``, a folder of tables or
    another version; ``read_current`` merges them.
    """
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(table_path(version_path, name))
    for name, df in (changes or {}).items():
        df.write.mode("overwrite").parquet(_changes_path(version_path, name))
    manifest = json.dumps({"tables": sorted(tables), "changes": sorted(changes or {}), "base": base})
    (
        spark.createDataFrame([(manifest,)], "manifest string")
        .coalesce(1)
        .write.mode("overwrite")
        .text(f"{version_path}/{PUBLISHED_MARKER}")
    )
    return version_path


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because there is nothing at its path."""
    return error.getCondition() == "PATH_NOT_FOUND"


def _manifest(spark: SparkSession, version_path: str) -> dict | None:
    """What a published version holds; None for any other folder."""
    try:
        row = spark.read.text(f"{version_path}/{PUBLISHED_MARKER}").first()
    except AnalysisException as error:
        if is_missing(error):
            return None
        raise
    return None if row is None else json.loads(row[0])


def is_published(spark: SparkSession, version_path: str) -> bool:
    return _manifest(spark, version_path) is not None


def _changes_path(version_path: str, name: str) -> str:
    return f"{version_path.rstrip('/')}/{name}.changes.parquet"


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table as of a version: its last whole copy with all changes since.

    ``root`` is a published version or a plain folder of tables. However many
    versions of changes lie on top of each other, the whole copy is read and
    joined once; each id takes the rows of the newest version that names it.
    """
    changes = []
    while True:
        manifest = _manifest(spark, root) or {"tables": [name]}
        if name in manifest["tables"] or manifest.get("base") is None:
            whole = read_table(spark, root, name)
            break
        if name in manifest["changes"]:
            changes.append(_changes_path(root, name))
        root = manifest["base"]
    if not changes:
        return whole
    stored = T.StructType([*schemas.schema(name).fields, T.StructField("_removed", T.BooleanType())])
    levels = [spark.read.schema(stored).parquet(path).withColumn("_age", F.lit(age)) for age, path in enumerate(changes)]
    every = reduce(DataFrame.unionByName, levels)
    newest = every.groupBy(F.col("id").alias("_id")).agg(F.min("_age").alias("_newest"))
    current = every.join(newest, (F.col("id") == F.col("_id")) & (F.col("_age") == F.col("_newest"))).where(~F.col("_removed"))
    return whole.join(newest, F.col("id") == F.col("_id"), "left_anti").unionByName(current.select(*whole.columns))


def compact(spark: SparkSession, root: str, out_root: str, names=schemas.BUSINESS_TABLES) -> str:
    """Publish whole copies of the tables as of the version ``root``, so that reads need not merge its changes again."""
    return publish_tables(spark, {name: read_current(spark, root, name) for name in names}, new_version_path(out_root, "compacted"))


def load_snapshot(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Read the ten business tables with declared types and report rows per table.

    Every table's stored layout is checked first; a missing or mistyped column
    fails the job before anything is written. When ``out_root`` is given, all
    ten tables are written to a new snapshot version that is published only
    after the last one is complete. Rows are kept exactly as read.
    """
    for name in schemas.BUSINESS_TABLES:
        verify_layout(spark, root, name)
    tables = load_tables(spark, root)
    if out_root is not None:
        version = publish_tables(spark, tables, new_version_path(out_root))
        tables = load_tables(spark, version)
    counts = None
    for name in schemas.BUSINESS_TABLES:
        one = tables[name].agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.col("rows").cast("bigint")
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts


def read_jdbc_table(
    spark: SparkSession, url: str, name: str, properties: dict[str, str], partitions: int = 8
) -> DataFrame:
    """Read one business table from a relational database in parallel ranges of ``id``.

    The id bounds come from one aggregate query; Spark then issues
    ``partitions`` range queries, one per task. Columns are cast to the
    declared layout so the rest of the library sees the same types as from
    Parquet. Needs the database's JDBC driver on the classpath.
    """
    bounds = (
        spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {name}) bounds", properties=properties)
        .first()
    )
    lo, hi = (bounds["lo"], bounds["hi"]) if bounds is not None else (None, None)
    if lo is None:
        df = spark.read.jdbc(url, name, properties=properties)
    else:
        df = spark.read.jdbc(
            url, name, column="id", lowerBound=int(lo), upperBound=int(hi) + 1, numPartitions=partitions,
            properties=properties,
        )
    present = set(df.columns)
    return df.select(
        *[
            (F.col(c.name) if c.name in present else F.lit(None)).cast(c.dtype).alias(c.name)
            for c in schemas.layout(name)
        ]
    )


def export_json(df: DataFrame, path: str) -> None:
    """Write a report as JSON lines, one object per row, keeping NULL fields."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
