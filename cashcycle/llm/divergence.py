"""How far the sources of a language are apart in their vocabulary, and which terms set each source off.

Every source is a column of term probabilities over its language's vocabulary,
and such columns are long but repetitive: most terms are rare, and absent from
most sources. So the vocabulary is ordered to bring terms with equal counts in
all sources together, and each source's column is kept as runs of equal
values. Two sources are compared run by run: between two neighbouring run
boundaries of either, both values are constant, and the difference counts as
often as that stretch is long.

All arithmetic is exact. Probabilities are whole billionths.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashcycle.functions.numbering import number_rows
from cashcycle.llm.tables import broadcast_if_small, read, stored

MIN_DOCS = 10
TOP = 10
_TERM = re.compile(rb"[a-z\x80-\xff]+")
_HELD = 500_000  # entries that a task gathers before it passes them on
_CELLS = 50_000  # counts in one stretch of the vocabulary
_COUNTS = "lang string, source string, term binary, n long, docs long"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts by language, source and term; a row without a term for every group met."""
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.binary()), ("n", pa.int64()), ("docs", pa.int64())])

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in n.items():
            own = docs[lang, source]
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * (len(found) + 1), pa.string()), pa.array([source] * (len(found) + 1), pa.string()),
                pa.array([None, *found], pa.binary()), pa.array([0, *found.values()], pa.int64()),
                pa.array([0, *(own[x] for x in found)], pa.int64())], schema=schema)
        n.clear()
        docs.clear()

    n, docs = defaultdict(Counter), defaultdict(Counter)
    for batch in batches:
        for k, (lang, source, text) in enumerate(zip(*batch.columns)):
            group, terms = (lang.as_py(), source.as_py()), _TERM.findall(text.as_py().lower())  # on bytes, only A-Z have a lower case
            n[group].update(terms)
            docs[group].update(set(terms))
            if k % 100 == 99 and sum(map(len, n.values())) > _HELD:
                yield from passed_on()
    yield from passed_on()


def _share(n: Column) -> Column:
    """The smoothed probability of a term with ``n`` occurrences, in billionths and at least 1."""
    size = F.col("total") + 2 * F.col("vocabulary")
    large = F.call_function("div", (n.cast("decimal(20,0)") + 2) * F.lit(1_000_000_000).cast("decimal(10,0)"), size.cast("decimal(20,0)"))
    return F.when(n < 9_000_000_000, F.call_function("div", (n + 2) * F.lit(1_000_000_000), size)).otherwise(large) + 1


def _gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _column(at: np.ndarray, until: np.ndarray, p: np.ndarray, absent: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """One source's column over a stretch of ``length`` terms as runs: where each begins, and its value."""
    begins = np.concatenate([[0], np.stack([at, until], 1).reshape(-1)])
    values = np.concatenate([[absent], np.stack([p, np.full(len(p), absent)], 1).reshape(-1)])
    filled = np.append(begins[1:], length) > begins
    begins, values = begins[filled], values[filled]
    new = np.append(True, values[1:] != values[:-1])
    return begins[new], values[new]


def _compare(rows: pa.Table) -> pa.Table:
    """Summed differences of all pairs of sources over one stretch of a language's vocabulary.

    Per source, a row without ``at`` holds the value of its absent terms, the
    others the runs of terms that it has.
    """
    rows = rows.sort_by([("source", "ascending"), ("at", "ascending")])
    names = rows["source"].combine_chunks().dictionary_encode()
    source, absent = names.indices.to_numpy(), rows["at"].is_null().to_numpy()
    at, until, p = (rows[c].fill_null(0).to_numpy() for c in ("at", "until", "p"))
    length, columns, out = int(until.max()), [], []
    for k in range(len(names.dictionary) if length else 0):
        own = slice(*np.searchsorted(source, [k, k + 1]))
        met = ~absent[own]
        columns.append(_column(at[own][met], until[own][met], p[own][met], int(p[own][~met][0]), length))
    for k in range(len(names.dictionary)):
        for other in range(k):
            value = 0
            if length:
                (begins, own), (others, theirs) = columns[k], columns[other]
                cuts = np.union1d(begins, others)
                x = own[np.searchsorted(begins, cuts, "right") - 1]
                y = theirs[np.searchsorted(others, cuts, "right") - 1]
                value = int(((x - y) ** 2 // (x + y) * np.diff(np.append(cuts, length))).sum())
            out.append((k, other, value))
    a, b, value = (np.array(x, np.int64) for x in zip(*out)) if out else [np.zeros(0, np.int64)] * 3
    lang = pa.array([rows["lang"][0].as_py()] * len(out), pa.string())
    return pa.table([lang, names.dictionary.take(pa.array(a)), names.dictionary.take(pa.array(b)), pa.array(value)], ["lang", "source", "item", "value"])


def vocabulary_counts(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """(lang, source, term, n, lang_n, home, like_0, like_1) for the terms in at least ``min_docs`` documents of a language.

    ``lang_n`` counts the term in the whole language. The last three are equal
    for terms with equal counts in every source; ``home`` stands for the source
    with most occurrences and their number. Each (lang, source) also has one row
    without a term.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")),
                        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    counts = stored(texts.mapInArrow(_count_terms, _COUNTS).repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    largest = F.shiftleft(F.least("n", F.lit(1 << 42)), 20) + F.pmod(F.xxhash64("source"), F.lit(1 << 20))
    terms = counts.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), F.max(largest).alias("home"),
        *(F.bit_xor(F.xxhash64(F.lit(seed), "source", "n")).alias(f"like_{seed}") for seed in range(2)))
    kept = stored(terms.where((F.col("docs") >= min_docs) | F.col("term").isNull()).select(
        F.col("lang").alias("_lang"), F.col("term").alias("_term"), "lang_n", "home", "like_0", "like_1"))
    same = (F.col("lang") == F.col("_lang")) & F.col("term").eqNullSafe(F.col("_term"))
    return counts.drop("docs").join(broadcast_if_small(kept), same).drop("_lang", "_term")


def _pairs(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): the summed difference of every two sources of a language, both ways."""
    same = ["lang", "home", "like_0", "like_1"]
    rows = cells.groupBy(*same, "source", "p").agg(F.count(F.lit(1)).alias("length"))
    rows = stored(rows)
    blocks = number_rows(rows.groupBy(*same).agg(F.max("length").alias("length")), ["lang", F.pmod("home", F.lit(1 << 20)), *same[1:]], "_no", start=0)
    sizes = groups.groupBy("lang").agg(F.count(F.lit(1)).alias("sources"))
    firsts = blocks.groupBy("lang").agg(F.min("_no").alias("_first"))
    stretch = F.floor((F.col("_no") - F.col("_first")) * F.col("sources") / _CELLS)
    so_far = Window.partitionBy("lang", "stretch").orderBy("_no").rowsBetween(Window.unboundedPreceding, 0)
    placed = stored(
        blocks.join(broadcast_if_small(stored(sizes.join(firsts, "lang"))), "lang").withColumn("stretch", stretch)
        .select(*same, "stretch", "length", F.sum("length").over(so_far).alias("until")))
    runs = rows.drop("length").join(placed, same).select(
        "lang", "stretch", "source", (F.col("until") - F.col("length")).alias("at"), "until", "p")
    stretches = placed.select("lang", "stretch").distinct()
    absent = groups.join(stretches, "lang", "left").select(
        "lang", F.coalesce("stretch", F.lit(0)).alias("stretch"), "source", F.lit(None).cast("long").alias("at"), F.lit(None).cast("long").alias("until"),
        F.col("absent").alias("p"))
    found = runs.unionByName(absent).groupBy("lang", "stretch").applyInArrow(_compare, "lang string, source string, item string, value long")
    one_way = stored(found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    return one_way.unionByName(one_way.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))


def source_divergence(docs: DataFrame, *, min_docs: int = MIN_DOCS, top: int = TOP) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language in ``docs``.

    Part ``pair`` ranks the other sources of the language by their difference in
    vocabulary, largest first. Part ``term`` ranks the ``top`` terms that the
    source uses more than its language does, by the same measure. NULL
    languages, sources and texts count as empty ones; a language whose terms all
    are too rare has differences of 0. Repeated rows count each; other columns
    do not matter. No documents give no rows.
    """
    counts = stored(vocabulary_counts(docs, min_docs))
    known = counts.where("term IS NOT NULL")
    sizes = counts.groupBy("lang").agg(F.count_distinct("term").alias("vocabulary"), F.sum("n").alias("lang_total"))
    groups = stored(
        counts.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(sizes, "lang")
        .withColumn("absent", F.when(F.col("vocabulary") > 0, _share(F.lit(0)))))
    cells = known.join(broadcast_if_small(groups), ["lang", "source"]).withColumn("p", _share(F.col("n")))
    whole = cells.drop("total").withColumnRenamed("lang_total", "total").withColumn("q", _share(F.col("lang_n")))
    up = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    terms = whole.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"),
                                        _gap(F.col("p"), F.col("q")).alias("value"))
    pairs = _pairs(cells, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    ranked = [part.withColumn("rank", F.row_number().over(up)) for part in (pairs, terms)]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top))


def documents_divergence(spark: SparkSession, root: str) -> DataFrame:
    """The sources of all documents compared language by language."""
    return source_divergence(read(spark, root, "documents"))
