"""Near-duplicate documents: every pair whose five-word shingles have a Jaccard similarity of 0.8 or more.

The join is exact. It works on inverted lists, from each shingle to the
documents that hold it:

1. Documents with equal shingle sets become one representative.
2. Shingles are dealt by hash into more parts than two similar sets can differ
   in, so the sets agree in a whole part. Representatives with an equal part
   could match. Inside a part's list sorted by size, each run of documents close
   enough in size is tied to the run's first one rather than paired. A set is
   listed under its largest parts only, just enough of them to include a common
   one. Unrelated texts hardly ever share a part of two or more shingles, so
   groups stay small however many texts there are.
3. Within each such group a T-occurrence search finds, for every document, the
   others that occur in at least T of its lists. As in DivideSkip, the short
   lists are merged, and the long ones are only probed, by binary search, for
   documents that the short ones have brought up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashcycle.functions.components import connected_components
from cashcycle.llm.tables import broadcast_if_small, read, stored

WORDS = 5
PERCENT = 80
_DIGESTS = ["doc_id", "n_shingles", "d1", "d2"]
_BLOCK = 2_000_000  # shingles in a block of a group
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text.

    Words lie between ASCII white space and A-Z count as a-z. A text of fewer
    words than a shingle is one shingle; one without words has none. Word
    hashes are Python's own, which Spark seeds alike in all its workers.
    """
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    if len(words) < WORDS:
        hashes = np.concatenate([hashes, np.full(WORDS - len(words), len(words), np.uint64)]) if words else hashes
    n = max(0, len(hashes) - WORDS + 1)
    mixed = np.zeros(n, np.uint64)
    for k in range(WORDS):
        mixed += hashes[k:k + n] * _MIX[k]
        mixed ^= mixed >> np.uint64(31)
    return np.unique((mixed * _MIX[0]).view(np.int64))


def _at_least(n: int | np.ndarray, whole: int = 100) -> int | np.ndarray:
    """``PERCENT`` / ``whole`` of n, rounded up."""
    return -(n * PERCENT // -whole)


def _overlap(x: int, y: int | np.ndarray) -> int | np.ndarray:
    """The least number of common shingles of two linked sets of ``x`` and ``y`` shingles."""
    return _at_least(x + y, 100 + PERCENT)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: id, number of shingles, two digests of the set."""
    for batch in batches:
        sizes, first, second = [], [], []
        for text in batch.column(1).to_pylist():
            own = shingle_set(text).view(np.uint64)
            sizes.append(len(own))
            first.append(int(own.sum().view(np.int64)) if len(own) else 0)
            second.append(int(((own ^ (own >> np.uint64(29))) * _MIX[1]).sum().view(np.int64)) if len(own) else 0)
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.int64()) for x in (sizes, first, second))], _DIGESTS)


def signatures(own: np.ndarray) -> np.ndarray:
    """Hashes of parts of a shingle set. Two different sets that link have one in common.

    Sets of up to 2, 4, 8... shingles are cut alike. A set is cut with those of
    its own size class, and with the class below if a set there can link to it.
    Each shingle that only one of two sets has spoils one part at most. With the
    parts in an order that does not depend on the set, the first one that both
    have is therefore among the first ``differ`` + 1 of either; only these are
    given. Large parts come first, since unrelated sets seldom share them.
    """
    n, out = len(own), [np.zeros(0, np.uint64)]
    places = (own.view(np.uint64) + np.uint64(1 << 63)) >> np.uint64(32)  # in the order of the set
    own_class = max(0, n - 1).bit_length()
    for top in {1 << max(0, own_class - 1), 1 << own_class}:
        largest = min(2 * top, n * 100 // PERCENT) if n <= top else top  # set that can link to this one
        differ = (n + largest) * (100 - PERCENT) // (100 + PERCENT)
        if _at_least(n) > top or not differ:
            continue
        part = places * np.uint64(int(0.27 * top + 0.75 * top ** 0.5) + 1) >> np.uint64(32)
        starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        sums = np.add.reduceat(own.view(np.uint64), starts)
        out.append(sums[np.lexsort((sums, -np.diff(np.append(starts, n))))[:differ + 1]])
        if len(sums) <= differ:  # rare, in small sets only: these are all compared
            out.append(np.array([top], np.uint64))
    return np.concatenate(out).view(np.int64)


def _signed(texts: pa.Array) -> pa.Array:
    """Each text's number of shingles and the signatures of its set."""
    sets = [shingle_set(text) for text in texts.to_pylist()]
    return pa.StructArray.from_arrays(
        [pa.array([len(own) for own in sets], pa.int64()), pa.array([signatures(own) for own in sets], pa.list_(pa.int64()))], ["n", "parts"])


_signed.__annotations__ = {"texts": pa.Array, "return": pa.Array}


def occurrence_search(sets: list[np.ndarray], indexed: int | None = None) -> Iterator[tuple[int, int]]:
    """Links between sets (given in order of size), enough to connect all linked ones.

    Each set looks for links among those before it; with ``indexed``, only the
    sets from that place on look, and only among the ones before the place.
    Sets that earlier links have already connected are skipped.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    holders = np.repeat(np.arange(len(sets)), sizes)
    every = np.concatenate(sets) if sets else np.zeros(0, np.int64)
    order = np.lexsort((holders, every))
    every, holders = every[order], holders[order]
    keys, starts = np.unique(every, return_index=True)
    ends = np.append(starts[1:], len(every))
    group = np.arange(len(sets))
    for q in range(indexed or 0, len(sets)):
        last = indexed or q
        least = np.searchsorted(sizes, _at_least(sizes[q]))  # smaller sets cannot reach the similarity
        if not sizes[q] or least >= last:
            continue
        lists = np.searchsorted(keys, sets[q])
        lengths = ends[lists] - starts[lists]
        lists = lists[np.argsort(lengths, kind="stable")]
        needed = int(_overlap(int(sizes[q]), int(sizes[least])))
        long = min(needed - 1, int(needed / (0.01 * np.log2(max(2, lengths.max())) + 1)))
        short = len(lists) - long
        merged = np.sort(np.concatenate([holders[starts[i]:ends[i]] for i in lists[:short]]), kind="stable")
        merged = merged[np.searchsorted(merged, least):np.searchsorted(merged, last)]
        found, hits = np.unique(merged, return_counts=True)
        wanted = _overlap(int(sizes[q]), sizes[found])
        able = (hits + long >= wanted) & (group[found] != group[q])
        found, hits, wanted = found[able], hits[able], wanted[able]
        for left, i in enumerate(lists[short:]):
            if not len(found):
                break
            own = holders[starts[i]:ends[i]]
            at = np.minimum(np.searchsorted(own, found), len(own) - 1)
            hits = hits + (own[at] == found)
            if left % 16 == 15:
                able = hits + (long - left - 1) >= wanted
                found, hits, wanted = found[able], hits[able], wanted[able]
        for other in found[hits >= wanted]:
            if group[other] != group[q]:
                group[group == group[other]] = group[q]
                yield q, int(other)


def _search_blocks(key: tuple, rows: pa.Table) -> pa.Table:
    """Links between two blocks of a group, or inside one."""
    left, right = key[1].as_py(), key[2].as_py()
    sets = sorted(
        ((block, len(own := shingle_set(text)), doc, own) for block, doc, text in zip(*(rows.column(c).to_pylist() for c in ("block", "doc_id", "text")))),
        key=lambda x: x[:3])
    indexed = None if left == right else sum(x[0] == left for x in sets)
    found = list(occurrence_search([x[3] for x in sets], indexed)) if indexed != 0 else []
    return pa.table({"a": pa.array([sets[i][2] for i, _ in found], pa.int64()), "b": pa.array([sets[j][2] for _, j in found], pa.int64())})


def _links(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Links (a, b) inside the groups of ``members`` (doc_id, component, n).

    A group is cut into blocks of bounded text by size; blocks whose sizes are
    too far apart to match never meet.
    """
    so_far = Window.partitionBy("component").orderBy("n", "doc_id")
    blocks = stored(members.withColumn("block", F.floor(F.sum("n").over(so_far) / _BLOCK)))
    spans = blocks.groupBy("component", "block").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    later = spans.select("component", F.col("block").alias("right"), F.col("least").alias("_least"))
    pairs = spans.join(later, "component").where(
        (F.col("block") <= F.col("right")) & (F.col("_least") * PERCENT <= F.col("most") * 100)
    ).select("component", F.col("block").alias("left"), "right")
    placed = blocks.join(pairs, "component").where("block = left OR block = right").drop("n")
    grouped = texts.join(broadcast_if_small(blocks.select("doc_id"), 2_000_000), "doc_id", "left_semi")  # most texts are in no group
    return grouped.join(broadcast_if_small(stored(placed)), "doc_id").groupBy("component", "left", "right").applyInArrow(
        _search_blocks, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row: the smallest id reachable over links, itself included.

    Rows without words have no shingles and link with nothing. Rows that share
    an id are one node with several texts. A row without an id has no component
    and links nothing.
    """
    texts = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    found = stored(texts.mapInArrow(_digests, "doc_id long, n_shingles long, d1 long, d2 long"))
    same = ["n_shingles", "d1", "d2"]
    filled = found.where("n_shingles > 0 AND doc_id IS NOT NULL").select("doc_id", *same)
    sets = filled.groupBy(*same).agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    firsts = stored(sets)
    copies = filled.join(firsts.where("copies > 1"), same).where("doc_id != first").select("doc_id", "first")
    only_copies = stored(copies.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_anti").select("doc_id").distinct())
    alone = texts.where("doc_id IS NOT NULL").join(broadcast_if_small(only_copies, 2_000_000), "doc_id", "left_anti")

    signed = F.arrow_udf(_signed, "n long, parts array<long>").asNondeterministic()
    lists = alone.select("doc_id", signed("text").alias("x")).select("doc_id", "x.n", F.explode("x.parts").alias("part"))
    by_size = Window.partitionBy("part").orderBy("n", "doc_id")
    before = lists.select("*", F.lag("n").over(by_size).alias("_n"))
    alone_so_far = F.col("_n").isNull() | (F.col("_n") * 100 < F.col("n") * PERCENT)
    heads = before.select("doc_id", "n", F.last(F.when(alone_so_far, F.struct("doc_id", "n")), True).over(by_size).alias("_head"))
    near = stored(heads.select("doc_id", F.col("_head.doc_id").alias("_before"), "n", F.col("_head.n").alias("_n")).where("doc_id != _before").distinct())
    sizes = near.select("doc_id", "n").unionByName(near.select(F.col("_before").alias("doc_id"), F.col("_n").alias("n"))).groupBy("doc_id").agg(F.max("n").alias("n"))
    groups = connected_components(near.select("doc_id", "_before"))
    members = groups.select(F.col("node").alias("doc_id"), "component").join(sizes, "doc_id")

    several = copies.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")  # ids with another text of their own
    linked = connected_components(stored(_links(alone, members).unionByName(several.toDF("a", "b"))))
    tops = firsts.join(linked.withColumnRenamed("node", "first"), "first", "left").select(
        *same, F.coalesce("component", "first").alias("_component"))
    return found.select("doc_id", *same).join(tops, same, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("_component", "doc_id")).alias("component_id"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return near_duplicates(read(spark, root, "documents"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, whole groups of ids apart.

    Rows without an id stay. Of rows that repeat the kept id with other texts, all stay.
    """
    others = stored(near_duplicates(docs).where("doc_id != component_id").select(F.col("doc_id").alias("_copy")).distinct())
    return docs.join(broadcast_if_small(others, 2_000_000), F.col("doc_id") == F.col("_copy"), "left_anti")
