"""Benchmark decontamination: passages of benchmark items found in documents, by a prefix-filtered join.

An item is cut into windows of ten words, and a window into runs of three. One
pass over the documents notes where they hold runs of any item. A document
that contains a window has all its runs, so it is enough to join on one of
them: the rarest in the documents. There, the window must fit into the
document at that position, and all its runs must follow one another.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcycle.llm.tables import broadcast_if_small, read, stored

WINDOW = 10
RUN = 3
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MAX_BITS = 22


def words(text: Column) -> Column:
    """Lower-case words: runs of ASCII letters and digits and of all characters beyond ASCII. NULL has none."""
    given = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(given) == F.length(given)  # then the faster lower() changes A-Z only
    lower = F.when(ascii_only, F.lower(given)).otherwise(F.translate(given, _UPPER, _LOWER))
    return F.array_remove(F.split(lower, _BETWEEN), "")


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _runs(tokens: Column, length: int) -> Column:
    """Hashes of all runs of ``length`` words, by position from 0."""
    return with_value(tokens, lambda w: F.when(F.size(w) >= length, F.transform(
        F.sequence(F.lit(1), F.size(w) - (length - 1)),
        lambda i: F.xxhash64(F.lit(length), *(F.element_at(w, i + k) for k in range(length))))))


def item_windows(items: DataFrame, key: str = "item_id", text: str = "text") -> DataFrame:
    """(item_id, window): every window of an item; one of fewer words, but not none, is a single window."""
    w = items.select(F.col(key).alias("item_id"), words(F.col(text)).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - (WINDOW - 1)))
    return w.select("item_id", "w", F.explode(starts).alias("at")).select(
        "item_id", F.slice("w", F.col("at"), F.lit(WINDOW)).alias("window")).distinct()


class _Filter:
    """A bitmap of hashes that tells, inside an expression, which hashes cannot be among them.

    It grows with the number of hashes up to 4 million bits. Beyond that it lets more
    of the others through, which costs time but changes nothing: a join follows.
    """

    def __init__(self, hashes: DataFrame, column: str):
        n = hashes.count()
        self.bits = min(_MAX_BITS, max(12, (n * 64).bit_length()))
        h = F.col(column)
        cells = hashes.select(self._cell(h).alias("cell"), F.call_function("shiftleft", F.lit(1).cast("long"), self._bit(h)).alias("bit"))
        held = dict(cells.groupBy("cell").agg(F.bit_or("bit")).collect())
        self.map = F.expr("array(" + ",".join(f"{held.get(i, 0)}L" if held.get(i, 0) > -(2 ** 63) else "shiftleft(1L, 63)"
                                              for i in range(1 << (self.bits - 6))) + ")")

    def _cell(self, h: Column) -> Column:
        return F.shiftrightunsigned(h, 64 - self.bits + 6).cast("int")

    def _bit(self, h: Column) -> Column:
        return h.bitwiseAND(63).cast("int")

    def may_hold(self, h: Column) -> Column:
        return F.getbit(F.get(self.map, self._cell(h)), self._bit(h)) == 1


def find_passages(docs: DataFrame, items: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document (key, text_hash, n_words, n_hit, items): its words, the words inside found windows, the found items.

    NULL and empty texts have no words. ``text_hash`` tells rows apart that
    share a key; each is searched for itself. A window that several items share
    counts for all of them. Without items nothing is hit. Runs are compared by
    64-bit hashes.
    """
    windows = stored(
        item_windows(items).withColumn("k", F.least(F.size("window"), F.lit(RUN))).withColumn("n", F.size("window")))
    lengths = sorted(r[0] for r in windows.select("k").distinct().collect())
    by_length = F.coalesce(*(F.when(F.col("k") == k, _runs(F.col("window"), k)) for k in lengths or [RUN]))
    windows = stored(windows.select("item_id", "n", by_length.alias("runs")))
    wanted = _Filter(windows.select(F.explode("runs").alias("run")).distinct(), "run")

    def places(w: Column, k: int) -> Column:
        noted = F.transform(_runs(w, k), lambda h, at: F.when(wanted.may_hold(h), F.struct(at.alias("at"), h.alias("run"))))
        return F.filter(noted, lambda x: x.isNotNull())

    found = stored(docs.select(key, F.xxhash64(text).alias("text_hash"), with_value(
        words(F.col(text)), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), F.array(
            *(places(w, k) for k in lengths or [RUN])).alias("places"))).alias("x")).select(key, "text_hash", "x.*"))
    lists = found.select(key, "text_hash", "n_words", F.explode("places").alias("places")).where(F.size("places") > 0)

    rarity = lists.select(F.explode("places.run").alias("run")).groupBy("run").agg(F.count(F.lit(1)).alias("seen"))
    keyed = (
        windows.select("runs", "n", F.posexplode("runs").alias("offset", "run")).distinct().join(rarity, "run")
        .groupBy("runs", "n").agg(F.min(F.struct("seen", "run", "offset")).alias("x")).select("runs", "n", "x.run", "x.offset"))
    near = F.transform("places", lambda x, i: F.struct(
        x.alias("x"), F.least(i, F.lit(WINDOW)).alias("i"), F.slice("places", F.greatest(i - WINDOW, F.lit(0)) + 1, F.lit(2 * WINDOW)).alias("near")))
    keyed = stored(keyed)
    held = _Filter(keyed.select("run").distinct(), "run")
    rare = lists.select(key, "text_hash", "n_words", F.explode(
        F.filter(near, lambda x: held.may_hold(x["x"]["run"]))).alias("p")).select(key, "text_hash", "n_words", "p.*", "p.x.*")
    start = F.col("at") - F.col("offset")
    own = F.slice("near", F.greatest(F.col("i") - F.col("offset"), F.lit(0)) + 1, F.size("runs"))
    hits = (
        rare.join(broadcast_if_small(keyed), "run")
        .where((start >= 0) & (start + F.col("n") <= F.col("n_words")) & (F.col("i") >= F.col("offset")))
        .where((F.transform(own, lambda x: x["run"]) == F.col("runs")) & (own[0]["at"] == start)
               & (F.element_at(own, -1)["at"] == start + F.size("runs") - 1))
        .join(broadcast_if_small(windows).drop("n"), "runs")
        .groupBy(key, "text_hash").agg(
            F.size(F.array_distinct(F.flatten(F.collect_set(F.sequence(start, start + F.col("n") - 1))))).alias("n_hit"),
            F.collect_set("item_id").alias("items")))
    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"h.{c}")) for c in (key, "text_hash")]
    return found.alias("d").join(hits.alias("h"), same, "left").select(
        F.col(f"d.{key}"), "d.text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast(hits.schema["items"].dataType)).alias("items"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the number of its words that belong to benchmark passages, and a digest of the items."""
    found = find_passages(read(spark, root, "documents"), read(spark, root, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "items")


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no window of a benchmark item."""
    found = find_passages(docs, items).where("n_hit > 0").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_text"))
    return docs.join(
        broadcast_if_small(stored(found.distinct()), 2_000_000),
        F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_text")), "left_anti")
