"""Importance resampling: draw documents so that the sample resembles a target collection.

Words and pairs of neighbouring words are hashed into buckets. A bucket gains
by how much more often the target fills it than the corpus does, a document's
weight is the mean gain of its features, and documents are drawn without
replacement by adding Gumbel noise to their weights and taking the highest.

The buckets are crc32 values, computed for millions of overlapping spans of a
text at once. crc32 is linear over XOR: every byte contributes a value that
depends only on the byte and on its distance from the span's end. These values
stand in a table, so a span's crc32 is the XOR of its bytes' entries and of a
constant for its length.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcycle.functions.numbering import number_rows
from cashcycle.llm.tables import read, stored

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 25
SEED = 7

_REACH = 64  # distances in the table; longer spans are folded block by block
_STEP = 1 << 20  # bytes looked at together

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True


@lru_cache(maxsize=100_000)
def _constant(length: int) -> int:
    """What a span's length alone contributes: the crc32 of as many zero bytes."""
    return zlib.crc32(bytes(length))


_SHORT = np.array([_constant(n) for n in range(4 * _REACH)], np.uint32)
_TABLE = np.array([[zlib.crc32(bytes([b]) + bytes(d)) ^ _constant(d + 1) for b in range(256)] for d in range(_REACH)], np.uint32)


def _moved(crc: np.ndarray) -> np.ndarray:
    """Contributions moved away from the end by one block."""
    return (_TABLE[_REACH - 1][crc & 255] ^ _TABLE[_REACH - 2][crc >> 8 & 255]
            ^ _TABLE[_REACH - 3][crc >> 16 & 255] ^ _TABLE[_REACH - 4][crc >> 24])


def crc_of_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """crc32 of ``data[start:start + length]`` for each span; spans may overlap and hold at least one byte."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    blocks = -(-lengths // _REACH)
    first = np.cumsum(blocks) - blocks
    later = np.repeat(first + blocks, blocks) - np.arange(blocks.sum()) - 1  # blocks between this one and the span's end
    ends = np.repeat(starts + lengths, blocks) - later * _REACH
    begins = np.maximum(ends - _REACH, np.repeat(starts, blocks))
    sizes = ends - begins
    offsets = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) + np.repeat(begins - offsets, sizes)
    distance = np.repeat(ends, sizes) - at - 1
    parts = np.bitwise_xor.reduceat(_TABLE.reshape(-1)[distance * 256 + data[at]], offsets)
    crc = parts[first]
    open_, k = np.flatnonzero(blocks > 1), 1
    while len(open_):
        crc[open_] = _moved(crc[open_]) ^ parts[first[open_] + k]
        k += 1
        open_ = open_[blocks[open_] > k]
    short = lengths < len(_SHORT)
    constants = _SHORT[np.where(short, lengths, 0)]
    constants[~short] = [_constant(int(n)) for n in lengths[~short]]
    return crc ^ constants


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text, bucket, is a word) of every feature of a batch of UTF-8 texts, in parts of bounded size."""
    texts = texts.fill_null(b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + _STEP, "right")) - 1)
        data = _LOWER[whole[bounds[low]:bounds[high]]]
        inside = np.concatenate([[False], _IN_WORD[data], [False]])
        cuts = np.zeros(len(inside), bool)
        cuts[bounds[low:high] - bounds[low] + 1] = True  # a word does not run on into the next text
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cuts[1:]))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cuts[1:]))
        owner = low + np.searchsorted(bounds[low:high + 1] - bounds[low], starts, "right") - 1
        lengths = ends - starts
        joined = np.full(int(lengths.sum()) + len(lengths), 32, np.uint8)  # the words, with one space after each
        joined[np.arange(lengths.sum()) + np.repeat(np.arange(len(lengths)), lengths)] = data[inside[1:-1]]
        begins = np.cumsum(lengths + 1) - lengths - 1
        pair = np.flatnonzero(owner[1:] == owner[:-1])
        spans = ((begins, lengths, owner, True), (begins[pair], lengths[pair] + 1 + lengths[pair + 1], owner[pair], False))
        for begin, length, text, word in spans:
            upto = np.cumsum(length)
            for k in range(int(upto[-1]) // _STEP + 1 if len(upto) else 0):
                part = slice(*np.searchsorted(upto, [k * _STEP, (k + 1) * _STEP]))
                yield text[part], crc_of_spans(joined, begin[part], length[part]) % BUCKETS, word
        low = high


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts`` (one string column) fall into each of the 10,000 buckets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, bucket, _ in _features(batch.column(0)):
                total += np.bincount(bucket, minlength=BUCKETS)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met, pa.int64()), pa.array(total[met])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    found = texts.select(F.col(texts.columns[0]).cast("binary")).mapInArrow(count, "bucket long, n long")
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():  # one row per bucket
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1,000 times the log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    s_all, t_all = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def resample(docs: DataFrame, target: DataFrame, *, key: str = "doc_id", text: str = "text",
             percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank) for every row of ``docs``; the drawn ones have a rank.

    ``percent`` of the rows with at least ``min_words`` words are drawn, rounded
    down: those with the highest scores, smaller ids first among equals. NULL
    texts have no words; texts without words weigh 0. A NULL id is hashed as an
    empty one and comes last among equals. Rows that repeat an id share its
    noise and are drawn each for itself. Other columns do not matter.
    """
    gains = bucket_gains(bucket_counts(docs.select(text)), bucket_counts(target.select(text)))

    def weigh(texts: pa.Array) -> pa.Array:
        words, features, total = np.zeros((3, len(texts)), np.int64)
        for owner, bucket, word in _features(texts):
            found = np.bincount(owner, minlength=len(texts))
            features += found
            words += found if word else 0
            total += np.bincount(owner, gains[bucket], len(texts)).astype(np.int64)
        return pa.StructArray.from_arrays([pa.array(x) for x in (words, features, total // np.maximum(features, 1))], ["n_words", "n_features", "weight"])

    weigh.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    weight = F.arrow_udf(weigh, "n_words long, n_features long, weight long").asNondeterministic()
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = stored(
        docs.select(F.col(key).alias("doc_id"), weight(F.col(text).cast("binary")).alias("_w")).select("doc_id", "_w.*")
        .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(draw)))))
    able = scored.where(F.col("n_words") >= min_words)
    wanted = able.count() * percent // 100
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("n_features"), F.col("weight")]
    ranked = number_rows(able, order, "rank").withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return ranked.unionByName(scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long")))


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Every document's weight for a sample that resembles the benchmark, and its place in the sample."""
    drawn = resample(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def draw_documents(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` whose id is drawn; see ``resample``. Rows without an id are left out."""
    drawn = resample(docs, target, **options).where("rank IS NOT NULL").select(F.col("doc_id").alias("_drawn")).distinct()
    key = options.get("key", "doc_id")
    rows = docs.select(F.struct("*").alias("_row"))
    return rows.join(drawn, F.col(f"_row.{key}") == F.col("_drawn"), "left_semi").select("_row.*")
