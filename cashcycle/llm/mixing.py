"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the mix by its weight, but never more than a
number of passes over its own text. What a capped source cannot take is shared
again among the others, until no source is above its cap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashcycle.functions.numbering import number_rows
from cashcycle.llm.tables import read, stored

MAX_EPOCHS = 3
_CELLS = 4096


def water_fill(sources: DataFrame, total: float, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``sources`` (source, size, weight) with ``target``: the words that each is to give.

    Targets add up to ``total``, or to ``max_epochs`` times all sizes if that is
    less. Sources are capped in rounds: each finds the common level of words
    per weight for those still free, and caps the ones it would fill too far.
    A weight that is NULL or not positive gives 0.
    """
    weight = F.when(F.col("weight") > 0, F.col("weight")).otherwise(0.0)
    cap = F.col("size") * F.lit(float(max_epochs))
    level, capped = 0.0, -1
    while True:
        full = (weight > 0) & (cap <= weight * level)
        n, held, free = sources.agg(
            F.coalesce(F.sum(full.cast("long")), F.lit(0)), F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, weight)), F.lit(0.0))).first()
        if n == capped:
            break
        capped, level = n, max(0.0, total - held) / free if free > 0 else float("inf")
    return sources.withColumn("target", F.when(weight > 0, F.least(cap, weight * level)).otherwise(0.0))


def take_repetitions(sized: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: ``sized`` (doc_id, source, size) with source_size, target and ``times``.

    Every document of a source is taken as many whole times as the target
    allows. The rest comes from one further pass over the documents in an order
    drawn from ``seed``, which ends where the source's words come nearest to the
    target. The place is found from sums over 4,096 cells of that order, then
    inside the one cell where the pass ends, so no source is sorted as a whole.
    Rows with equal id and size share their draw but are decided one by one.
    """
    at = F.xxhash64(F.lit(seed), "doc_id", "size")
    rows = sized.withColumn("_at", at).withColumn("_cell", F.pmod(F.shiftright(at, 20), F.lit(_CELLS)).cast("int"))
    cells = rows.groupBy("source", "_cell").agg(F.sum("size").alias("_words"))
    up_to = Window.partitionBy("source").orderBy("_cell")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    goals = targets.select(F.col("source").alias("_source"), F.col("size").alias("source_size"), "target") \
        .withColumn("_epochs", epochs.cast("long")) \
        .withColumn("_rest", F.greatest(F.lit(0.0), F.col("target") - F.col("_epochs") * F.col("source_size")))
    ends = stored(
        cells.withColumn("_before", F.sum("_words").over(up_to) - F.col("_words"))
        .join(goals, F.col("source").eqNullSafe(F.col("_source")))
        .where(F.col("_before") <= F.col("_rest")).groupBy("_source", "source_size", "target", "_epochs", "_rest")
        .agg(F.max(F.struct("_cell", "_before")).alias("_last")))
    known = rows.join(F.broadcast(ends) if ends.count() <= 100_000 else ends, F.col("source").eqNullSafe(F.col("_source")))
    last = known.where(F.col("_cell") == F.col("_last._cell"))
    inside = Window.partitionBy("source").orderBy("_at", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.col("_last._before") + F.sum("size").over(inside) - F.col("size") / 2
    last = last.withColumn("_more", (reached < F.col("_rest")).cast("long"))
    others = known.where(F.col("_cell") != F.col("_last._cell")).withColumn(
        "_more", (F.col("_cell") < F.col("_last._cell")).cast("long"))
    return last.unionByName(others).select(
        *sized.columns, "source_size", "target", (F.col("_epochs") + F.col("_more")).alias("times"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, *, max_epochs: float = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """(doc_id, source, size, source_size, target, times) for a mix as large as all documents together.

    Sizes are words between ASCII white space; a NULL text has none. ``weights``
    (source, weight) defaults to 1, 2, 3, 1, 2, 3, ... over the sources in code
    point order, NULL last. NULL is a source like any other. No documents give no rows.
    """
    sized = stored(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long").alias("size")))
    sizes = stored(sized.groupBy("source").agg(F.sum("size").alias("size")))
    if weights is None:
        numbered = number_rows(sizes, [F.col("source").asc_nulls_last()], "_no", start=0)
        sources = numbered.select("source", "size", (F.col("_no") % 3 + 1).cast("double").alias("weight"))
    else:
        given = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("weight"))
        sources = sizes.join(given, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    return take_repetitions(sized, water_fill(stored(sources), float(total), max_epochs), seed)


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, repeats counted."""
    mix = mix_sources(read(spark, root, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "source", "times")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, with ``times``: how often a training run should read each."""
    times = mix_sources(docs).groupBy("doc_id", "source", "size").agg(F.max("times").alias("times"))
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")
    rows = docs.select(F.struct("*").alias("_row"), size.alias("_size"))
    same = (F.col("_row.doc_id").eqNullSafe(F.col("doc_id")) & F.col("_row.source").eqNullSafe(F.col("source"))
            & (F.col("_size") == F.col("size")))
    return rows.join(times, same).where("times > 0").select("_row.*", "times")
