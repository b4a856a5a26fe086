"""Removal of long passages that occur more than once, wherever they begin and whichever document holds them.

Every byte goes that lies in a string of 400 bytes which also starts at
another place, in the same document or another one. Two steps find them:

1. Texts are cut into overlapping stretches so that equal strings of 400 bytes
   fall into stretches with an equal core, however their surroundings differ.
   Only stretches whose core occurs twice can hold a repeat. Equal stretches
   are compared once.
2. The stretches go to shards by their cores. Each shard's suffixes are sorted
   by induction, with a core as one symbol; neighbours that have 400 bytes in
   common are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cashcycle.llm.suffix_sort import sort_suffixes
from cashcycle.llm.tables import broadcast_if_small, read, stored

LENGTH = 400
_GRAM = 8
_STEP = 1 << 18  # bytes cut together
_PLACE = np.uint64((1 << 20) - 1)
_SHARD = 2_000_000  # symbols sorted together, unless more share one core
_WIDTH = 100
_CROWD = 20_000  # stretches with one core that a task sorts
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_STRETCHES = "doc long, hash long, start int, size int, offset int, core long, digest long"


def _powers(factor: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(_STEP + LENGTH, factor, np.uint64)))


def cut_stretches(data: np.ndarray, ends: np.ndarray, length: int, width: int, powers: tuple) -> tuple[np.ndarray, ...]:
    """(begin, end, offset, core, digest) of the stretches of texts that lie one after another in ``data`` and end at ``ends``.

    Each string of ``length`` bytes has an anchor: the eight bytes with the
    smallest hash in it. Neighbouring strings with one anchor, at distances from
    their beginning that fall into one band of ``width``, form a stretch. Its
    core, ``offset`` bytes from its beginning, is what all such strings have in
    common: ``length - width + 1`` bytes.
    """
    n = len(data) - length + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    grams = data.astype(np.uint64)
    for k in (1, 2, 4):
        grams = grams[:-k] | grams[k:] << np.uint64(8 * k)
    for shift in (32, 29):
        grams *= _FACTOR
        grams ^= grams >> np.uint64(shift)
    least, reach, wanted = grams & ~_PLACE | np.arange(len(grams), dtype=np.uint64), 1, length - _GRAM + 1
    while reach < wanted:
        k = min(reach, wanted - reach)
        least = np.minimum(least[:-k], least[k:])
        reach += k
    firsts = np.append(0, ends[:-1])
    edges = np.unique(np.concatenate([np.flatnonzero(least[1:] != least[:-1]) + 1, firsts, np.maximum(firsts, ends - length + 1), [n]]))
    begins, until = edges[:-1], edges[1:]
    inside = (until <= n) & (begins + length <= ends[np.searchsorted(ends, begins, "right") if len(ends) > 1 else 0])
    begins, until = begins[inside], until[inside]
    anchor = (least[begins] & _PLACE).astype(np.int64)
    highest, lowest = (anchor - begins) // width, (anchor - until + 1) // width
    several = highest - lowest + 1
    anchor, begins, until = (np.repeat(x, several) for x in (anchor, begins, until))
    band = np.repeat(highest + np.cumsum(several) - several, several) - np.arange(len(begins))
    core = anchor - band * width
    begins, until = np.maximum(begins, core - width + 1), np.minimum(until, core + 1)
    end = until + length - 1
    sums = np.append(np.uint64(0), np.cumsum(grams * powers[0][:len(grams)]))
    hashed = lambda low, high: ((sums[high - _GRAM + 1] - sums[low]) * powers[1][low]).view(np.int64)
    return begins, end, core - begins, hashed(core, core + length - width + 1), hashed(begins, end)


def _cut(length: int, width: int):
    """A function from batches of (doc, hash, text) to their stretches."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = int(_FACTOR)
        powers = _powers(factor), _powers(pow(factor, -1, 1 << 64))

        def found(parts: list[tuple]) -> pa.RecordBatch:
            data = np.concatenate([np.frombuffer(text, np.uint8) for _, _, _, text in parts])
            ends = np.cumsum([len(text) for _, _, _, text in parts])
            begins, until, offsets, cores, digests = cut_stretches(data, ends, length, width, powers)
            part = np.searchsorted(ends, begins, "right")
            first = np.array([start for _, _, start, _ in parts]) + np.array([len(text) for _, _, _, text in parts]) - ends
            doc = pa.array([doc for doc, _, _, _ in parts], pa.int64()).take(pa.array(part))
            return pa.RecordBatch.from_arrays(
                [doc, pa.array(np.array([h for _, h, _, _ in parts])[part]), pa.array((begins + first[part]).astype(np.int32)),
                 pa.array((until - begins).astype(np.int32)), pa.array(offsets.astype(np.int32)), pa.array(cores), pa.array(digests)],
                ["doc", "hash", "start", "size", "offset", "core", "digest"])

        parts, held = [], 0
        for batch in batches:
            for doc, h, text in zip(*batch.columns):
                text = text.as_buffer()
                for start in range(0, max(1, len(text) - length + 1), _STEP // 2):
                    part = text[start:start + _STEP // 2 + length - 1]
                    if held + len(part) > _STEP:
                        yield found(parts)
                        parts, held = [], 0
                    parts.append((doc.as_py(), h.as_py(), start, part))
                    held += len(part)
        if parts:
            yield found(parts)

    return cut


def repeated_starts(stretches: list[tuple[int, int, bytes]], length: int, width: int) -> list[np.ndarray]:
    """Per stretch (core, offset, text), for each string of ``length`` bytes in it: whether it also starts at another place of any.

    Stretches with one core have it in common with all their strings, so it is sorted as one symbol.
    """
    inner = length - width + 1
    cores = np.unique([core for core, _, _ in stretches], return_inverse=True)[1] + 258
    parts = []
    for core, (_, offset, text) in zip(cores, stretches):
        symbols = np.frombuffer(text, np.uint8).astype(np.int32) + 2
        parts += [symbols[:offset], [core], symbols[offset + inner:], [1]]
    order, common = sort_suffixes(np.concatenate([*parts, [0]]).astype(np.int32))
    long = common >= width
    repeated = np.zeros(len(order), bool)
    repeated[order] = long | np.append(long[1:], False)
    sizes = np.array([len(text) - inner + 2 for _, _, text in stretches])
    return [repeated[b:b + len(text) - length + 1] for b, (_, _, text) in zip(np.cumsum(sizes) - sizes, stretches)]


def _search(length: int, width: int):
    """A function from stretches in order of their cores to the spans of repeats in them."""

    def spans(shard: list[tuple]) -> pa.RecordBatch:
        rows = []
        for (core, digest, copies, _, _), found in zip(shard, repeated_starts([(x[0], x[3], x[4]) for x in shard], length, width)):
            edges = np.flatnonzero(np.diff(np.concatenate([[False], found | (copies > 1), [False]])))
            rows += [(core, digest, low, high + length - 1) for low, high in edges.reshape(-1, 2).tolist()]
        columns = list(zip(*rows)) or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))], ["core", "digest", "low", "high"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held = [], 0
        for batch in batches:
            for row in zip(*batch.columns):
                row = tuple(x.as_py() for x in row)
                if held > _SHARD and row[0] != shard[-1][0]:
                    yield spans(shard)
                    shard, held = [], 0
                shard.append(row)
                held += len(row[-1]) - length + 2 * width
        if shard:
            yield spans(shard)

    return search


def _remove(text: str):
    """A function from batches of rows with their ``_spans`` to the rows with what stays of their texts."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 100):  # few at a time, since texts can be long
                part = batch.slice(first, 100)
                kept, gone, runs = [], [], []
                for whole, found in zip(part[text].cast(pa.binary()), part["_spans"]):
                    whole, at, n, parts = whole.as_py() or b"", 0, 0, []
                    for low, high in sorted((x["low"], x["high"]) for x in found.as_py() or ()):
                        if low > at or not n:
                            parts.append(whole[at:low])
                            n += 1
                        at = max(at, high)
                    kept.append(b"".join([*parts, whole[at:]]))
                    gone.append(len(whole) - len(kept[-1]))
                    runs.append(n)
                columns = [pa.array(kept, pa.binary()), pa.array(gone, pa.int64()), pa.array(runs, pa.int64())]
                outcome = pa.StructArray.from_arrays(columns, ["kept", "n_removed", "n_spans"])
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], outcome], [*part.schema.names[:-1], "repeats"])

    return remove


def remove_repeats(docs: DataFrame, *, key: str = "doc_id", text: str = "text", length: int = LENGTH,
                   width: int = _WIDTH, crowd: int = _CROWD) -> DataFrame:
    """``docs`` with a struct column ``repeats`` of (kept, n_removed, n_spans).

    ``kept`` is the UTF-8 text without repeated passages; a character can be cut
    apart where one begins or ends. A NULL text counts as an empty one. Rows
    that repeat a text are copies of each other, those with one id too, so all
    of it goes if it is long enough. ``width`` and ``crowd`` divide the work and
    do not change the result: more than ``crowd`` different stretches around one
    core are too many for one task, so their strings are compared one by one.
    """
    outcome = StructType().add("repeats", StructType().add("kept", "binary").add("n_removed", "long").add("n_spans", "long"))
    whole = F.col(f"_row.{text}").cast("binary")
    rows = docs.select(F.struct("*").alias("_row")).withColumn("doc", F.col(f"_row.{key}").cast("long")).withColumn("hash", F.xxhash64(whole))
    texts = rows.where(F.length(whole) >= length).select("doc", "hash", whole.alias("text"))

    every = stored(texts.mapInArrow(_cut(length, width), _STRETCHES))
    again = stored(every.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("core"))
    stretches = stored(every.join(broadcast_if_small(again), "core", "left_semi"))
    different = stored(stretches.groupBy("core", "digest").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc", "hash", "start", "size", "offset")).alias("at")))
    groups = different.groupBy("core").agg(F.count(F.lit(1)).alias("different"))
    shared = stored(different.join(groups, "core").select("at.*", "core", "digest", "copies", "different"))
    alike = shared.where("different = 1").select("core", "digest", F.lit(0).alias("low"), F.col("size").alias("high"))

    places = shared.where("different > 1").groupBy(F.col("doc").alias("_doc"), F.col("hash").alias("_hash")).agg(
        F.collect_list(F.struct("start", "size", "offset", "core", "digest", "copies", "different")).alias("all"))
    pieces = stored(
        texts.join(places, F.col("doc").eqNullSafe(F.col("_doc")) & (F.col("hash") == F.col("_hash")))
        .select("text", F.explode("all").alias("x"))
        .select("x.core", "x.digest", "x.copies", "x.offset", F.substring("text", F.col("x.start") + 1, F.col("x.size")).alias("text"), "x.different"))
    spans = "core long, digest long, low int, high int"
    sorted_ = pieces.where(F.col("different") <= crowd).drop("different").repartition("core").sortWithinPartitions("core").mapInArrow(
        _search(length, width), spans)
    strings = stored(pieces.where(F.col("different") > crowd).select("core", "digest", "text").mapInArrow(_cut(length, 1), _STRETCHES))
    twice = strings.groupBy("core", "digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("core", "digest")
    crowded = strings.join(twice, ["core", "digest"], "left_semi").select(
        F.col("doc").alias("core"), F.col("hash").alias("digest"), F.col("start").alias("low"), (F.col("start") + length).alias("high"))
    copied = pieces.where((F.col("different") > crowd) & (F.col("copies") > 1)).select(
        "core", "digest", F.lit(0).alias("low"), F.length("text").alias("high"))
    found = stored(alike.unionByName(sorted_).unionByName(crowded).unionByName(copied))
    spans = stretches.join(found, ["core", "digest"]).groupBy(F.col("doc").alias("_doc"), F.col("hash").alias("_hash")).agg(
        F.collect_set(F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))).alias("spans"))
    return rows.join(spans, F.col("doc").eqNullSafe(F.col("_doc")) & (F.col("hash") == F.col("_hash")), "left") \
        .select("_row.*", F.col("spans").alias("_spans")) \
        .mapInArrow(_remove(text), StructType([*docs.schema.fields, *outcome]))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that occur more than once.

    The hash is of the remaining bytes. In ``text``, parts of a character that a
    passage has cut apart are replacement characters.
    """
    docs = read(spark, root, "documents").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "repeats.n_removed", "repeats.n_spans",
        F.sha2("repeats.kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("repeats.kept").cast("string")).alias("text"))
