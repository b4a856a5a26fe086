"""Removal of lines that many sites carry: notices, menus, licence texts and other boilerplate.

The number of distinct sites of every line is estimated by HyperLogLog
sketches, which merge by plain aggregation however many rows share a line.
Where the estimate is too close to the threshold to decide, the sites are
counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcycle.llm.near_duplicates import near_duplicates
from cashcycle.llm.tables import broadcast_if_small, read, stored

MIN_SITES = 5
MIN_WORDS = 3
COPY_SHARE = 0.8
COMPARED_SHARE = 0.5  # a near copy of a text that loses COPY_SHARE of its words loses more than this itself
_SKETCH_BITS = 12


def _key(line: Column) -> Column:
    """Hash of a line without outer white space, ignoring case; two hashes, so that no two lines of a corpus meet."""
    plain = F.lower(F.trim(line))
    return F.struct(F.xxhash64(plain).alias("h"), F.hash(plain).alias("g"))


def _words(line: Column) -> Column:
    return F.regexp_count(line, F.lit(r"[^ \t-\r]+"))


def spread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The keys of lines found on ``min_sites`` distinct sites or more.

    ``lines`` has columns ``key`` and ``site``; rows without a site count for none.
    """
    error = 3 * 1.04 / 2 ** (_SKETCH_BITS / 2)
    sites = lines.where("site IS NOT NULL").groupBy("key").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(_SKETCH_BITS))).alias("sites"))
    likely = stored(sites.where(F.col("sites") >= min_sites * (1 - error) - 1))
    near = likely.where(F.col("sites") <= min_sites * (1 + error) + 1)
    exact = (
        lines.where("site IS NOT NULL").join(broadcast_if_small(near).select("key"), "key", "left_semi")
        .groupBy("key").agg(F.count_distinct("site").alias("sites")).where(F.col("sites") >= min_sites))
    return stored(likely.where(F.col("sites") > min_sites * (1 + error) + 1).unionByName(exact).select("key"))


def _copies(docs: DataFrame, likely: DataFrame, key: str, text: str) -> DataFrame:
    """(copy, hash) of the rows named by ``likely`` whose whole text is a near copy of another such row's."""
    rows = stored(
        docs.where(F.col(text).isNotNull()).join(broadcast_if_small(likely), F.col(key).eqNullSafe(F.col("doc")), "left_semi")
        .select(F.col(key).alias("copy"), F.xxhash64(text).alias("hash"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("id")))
    if rows.isEmpty():
        return rows.select("copy", "hash")
    groups = stored(near_duplicates(rows, "id", "text").select(F.col("doc_id").alias("id"), "component_id"))
    several = groups.groupBy("component_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return stored(rows.drop("text").join(groups.join(several, "component_id", "left_semi"), "id", "left_semi").select("copy", "hash").distinct())


def remove_spread_lines(docs: DataFrame, *, key: str = "doc_id", text: str = "text", site: str = "source",
                        min_sites: int = MIN_SITES, min_words: int = MIN_WORDS, copy_share: float = COPY_SHARE) -> DataFrame:
    """``docs`` with a struct column ``cleaned`` of (text, removed): the text without cross-site lines, and how many went.

    Lines are parts between line feeds; one of fewer than ``min_words`` words
    is never boilerplate, since short lines meet by chance. A document that
    would lose ``copy_share`` of its words or more stays whole if its text is
    a near copy of another document's, for whole-document deduplication to
    judge; else it is a short page with much boilerplate, and loses it. NULL
    texts stay NULL. Rows that share a key, or have none, are cleaned each for
    itself.
    """
    counted = F.transform(F.split(text, "\n"), lambda x: F.struct(x.alias("line"), _words(x).alias("words")))
    lines = stored(
        docs.where(F.col(text).isNotNull())
        .select(F.col(key).alias("doc"), F.col(site).alias("site"), counted.alias("all"))
        .select("doc", "site", F.aggregate("all", F.lit(0), lambda n, x: n + x.words).alias("size"), F.explode("all").alias("x"))
        .where(F.col("x.words") >= min_words).select("doc", "site", "size", "x.words", _key(F.col("x.line")).alias("key")))
    spread = broadcast_if_small(spread_lines(lines, min_sites))
    marks = stored(lines.join(spread, "key", "left_semi").groupBy("doc").agg(
        F.collect_set("key.h").alias("_spread"), F.sum("words").alias("lost"), F.min("size").alias("size")))
    likely = stored(marks.where(F.col("lost") >= min(COMPARED_SHARE, copy_share) * F.col("size")).select("doc"))
    copies = broadcast_if_small(_copies(docs, likely, key, text))
    whole = F.col(f"_row.{text}")
    joined = docs.select(F.struct("*").alias("_row")).join(
        marks.hint("merge"), F.col(f"_row.{key}").eqNullSafe(F.col("doc")), "left").join(
        copies, F.col(f"_row.{key}").eqNullSafe(F.col("copy")) & (F.xxhash64(whole) == F.col("hash")), "left")
    parts = F.split(whole, "\n")
    kept = F.filter(parts, lambda x: ~(F.array_contains("_spread", F.xxhash64(F.lower(F.trim(x)))) & (_words(x) >= min_words)))
    slim = F.when(F.col("_spread").isNotNull(), F.array_join(kept, "\n"))
    words = joined.select("_row", "hash", slim.alias("_slim"), (F.size(parts) - F.size(kept)).alias("_gone"))
    page = F.col("_slim").isNotNull() & (F.col("hash").isNull() | (_words(F.col("_slim")) > (1 - copy_share) * _words(whole)))
    return words.select("_row.*", F.struct(
        F.when(page, F.col("_slim")).otherwise(whole).alias("text"),
        F.when(page, F.col("_gone")).otherwise(0).cast("long").alias("removed")).alias("cleaned"))


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the lines that many sources carry."""
    cleaned = remove_spread_lines(read(spark, root, "documents").select("doc_id", "source", "text"))
    return cleaned.select("doc_id", "cleaned.text", F.col("cleaned.removed").alias("n_removed_lines"))


def drop_spread_lines(docs: DataFrame) -> DataFrame:
    """The documents with cleaned texts and their lengths brought up to date."""
    cleaned = remove_spread_lines(docs)
    text = F.col("cleaned.text")
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return cleaned.select(*(new[c].alias(c) if c in new else c for c in docs.columns))
