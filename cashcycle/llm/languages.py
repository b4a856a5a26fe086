"""Language identification as inference of a mixture of languages.

Each word of a document is taken to come from one language of a mixture. Byte
trigram models, learned from labelled documents, give each word's likelihood
in every language; expectation-maximisation estimates the document's language
proportions; languages whose presence does not raise the likelihood by more
than a penalty per language are then dropped and the rest re-estimated.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcycle.llm.tables import read, remainder

UNDETERMINED = "und"
_BINS = 1 << 16
_CHUNK = 1 << 18  # bytes looked at together; each takes about a hundred bytes of memory
_ROUNDS = 12
_ASCII_LETTER = re.compile(rb"[A-Za-z]")

# Byte classes: ASCII letters in lower case, all bytes of non-ASCII characters as they are, anything else a space.
_FOLD = np.full(256, 32, np.uint8)
_FOLD[128:] = np.arange(128, 256)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)


def _chunks(texts: list[bytes | None]) -> Iterator[tuple[int, int, np.ndarray]]:
    """(first text, texts, their folded bytes with a space before and two after each), a bounded number of bytes at a time."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or b"") + 3
        if size >= _CHUNK or i == len(texts) - 1:
            joined = b"".join(b" %b  " % (t or b"") for t in texts[start:i + 1])
            yield start, i + 1 - start, _FOLD[np.frombuffer(joined, np.uint8)]
            start, size = i + 1, 0


def _trigrams(folded: np.ndarray) -> np.ndarray:
    """The bin of the trigram around each byte but the first and last."""
    codes = folded[:-2].astype(np.uint32)
    codes = (codes << 8 | folded[1:-1]) << 8 | folded[2:]
    return (codes * np.uint32(2654435761)) >> np.uint32(16)


def _has_letter(text: bytes | None) -> bool:
    return bool(text) and (bool(_ASCII_LETTER.search(text)) or any(c.isalpha() for c in text.decode("utf-8", "replace")))


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood of each trigram bin (column) in each language (row)."""

    languages: list[str]
    log_likelihood: np.ndarray

    def detect(self, penalty: float = 1.0) -> Callable[[Column], Column]:
        """A column function: text to struct(lang, score, languages).

        ``lang`` is the language with the largest share of the words and
        ``score`` that share; ``languages`` lists all selected ones. NULL, empty
        and letterless texts, or a model of no language, give ``und`` and 0.
        A tie goes to the language first in code point order. ``penalty``
        times the logarithm of the word count is what a further language must add.
        """
        languages, table = self.languages, self.log_likelihood

        def infer(texts: pa.Array) -> pa.Array:
            values = texts.to_pylist()
            best, share, chosen = _mixtures(values, table, penalty)
            known = [bool(languages) and _has_letter(t) for t in values]
            names = [languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
            scores = [float(s) if k else 0.0 for s, k in zip(share, known)]
            sets = [[languages[j] for j in np.flatnonzero(c)] if k else [] for c, k in zip(chosen, known)]
            return pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(sets, pa.list_(pa.string()))],
                ["lang", "score", "languages"])

        infer.__annotations__ = {"texts": pa.Array, "return": pa.Array}
        column = F.arrow_udf(infer, "lang string, score double, languages array<string>").asNondeterministic()
        return lambda text: column(text.cast("binary"))


def _mixtures(texts: list[bytes | None], table: np.ndarray, penalty: float) -> tuple[list, list, list]:
    """Main language, its share and the set of languages of each text."""
    if not len(table):
        return [0] * len(texts), [0.0] * len(texts), [np.zeros(0, bool)] * len(texts)
    best, share, chosen = [], [], []
    for first, n, folded in _chunks(texts):
        spaces = folded == 32
        bins = _trigrams(folded)
        starts = np.flatnonzero(spaces[:-2] & ~spaces[1:-1])  # the space before each word
        words = np.array([np.add.reduceat(row[bins], starts) if len(starts) else row[:0] for row in table])
        words = np.exp(words - words.max(axis=0, initial=-np.inf)) + np.float32(1e-9)
        b, s, c = _mix(words, _words_per_text(texts, first, n, spaces), penalty)
        best += b.tolist()
        share += s.tolist()
        chosen += list(c)
    return best, share, chosen


def _words_per_text(texts: list, first: int, n: int, spaces: np.ndarray) -> np.ndarray:
    """Number of words of each text of a chunk."""
    edges = np.cumsum([0, *(len(t or b"") + 3 for t in texts[first:first + n])])
    begun = np.concatenate([[0], np.cumsum(spaces[:-1] & ~spaces[1:]), [0]])
    begun[-1] = begun[-2]
    return np.diff(begun[edges])


def _estimate(words: np.ndarray, n: np.ndarray, mix: np.ndarray) -> np.ndarray:
    """Expectation-maximisation of each text's proportions; texts leave the rounds as they settle."""
    mix, moving = mix.astype(np.float32), np.arange(len(n))
    for _ in range(_ROUNDS):
        own = n[moving]
        firsts = np.cumsum(own) - own
        joint = words * np.repeat(mix[moving], own, axis=0).T
        total = joint.sum(axis=0)
        new = np.stack([np.add.reduceat(row / total, firsts) for row in joint], axis=1) / own[:, None]
        going = np.abs(new - mix[moving]).max(axis=1) > 0.002
        mix[moving] = new
        if not going.any():
            break
        words, moving = words[:, np.repeat(going, own)], moving[going]
    return mix


def _mix(words: np.ndarray, counts: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Main language, its share and the selected languages of texts of ``counts`` words each.

    ``words`` has a row of likelihoods for each language.
    """
    k, filled = len(words), np.flatnonzero(counts)
    shares = np.full((len(counts), k), 1 / k, np.float32)
    selected = np.ones((len(counts), k), bool)
    if len(filled):
        n = counts[filled]
        mix = _estimate(words, n, shares[filled])
        keep = np.zeros(mix.shape, bool)
        keep[np.arange(len(mix)), mix.argmax(axis=1)] = True
        mixed = np.flatnonzero(mix.max(axis=1) < 0.999)
        if len(mixed):
            own = n[mixed]
            weighted = words[:, np.repeat(mix.max(axis=1) < 0.999, n)] * np.repeat(mix[mixed], own, axis=0).T
            total, firsts = weighted.sum(axis=0), np.cumsum(own) - own
            for j in range(k):  # the likelihood lost if language j goes and the others share its words
                rest = np.maximum(total - weighted[j], 1e-12) / np.maximum(1 - np.repeat(mix[mixed, j], own), 1e-6)
                keep[mixed, j] |= np.add.reduceat(np.log(total / rest), firsts) > penalty * np.log(own + 1)
        mix = np.where(keep, mix, 0)
        mix /= mix.sum(axis=1, keepdims=True)
        several = keep.sum(axis=1) > 1
        if several.any():
            mix[several] = _estimate(words[:, np.repeat(several, n)], n[several], mix[several])
        shares[filled], selected[filled] = mix, keep
    best = shares.argmax(axis=1)
    return best, shares[np.arange(len(counts)), best], selected


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Learn a model from every labelled row; rows without a text or language add nothing.

    Only the summed counts reach the driver: at most 65,536 numbers a language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = batch.column(1).to_pylist()
            texts = batch.column(0).to_pylist()
            for name in set(languages):
                own = [t for t, x in zip(texts, languages) if x == name]
                total = totals.setdefault(name, np.zeros(_BINS, np.int64))
                for _, _, folded in _chunks(own):
                    total += np.bincount(_trigrams(folded), minlength=_BINS)
        for name, total in totals.items():
            bins = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(bins), pa.string()), pa.array(bins, pa.int32()), pa.array(total[bins])],
                ["lang", "bin", "n"])

    rows = (
        labelled.select(F.col(text).cast("binary").alias("text"), F.col(lang).alias("lang"))
        .where("text IS NOT NULL AND lang IS NOT NULL")
        .mapInArrow(count, "lang string, bin int, n long")
        .groupBy("lang", "bin").agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(rows["lang"].unique())
    counts = np.full((_BINS, len(languages)), smoothing)
    if languages:
        np.add.at(counts, (rows["bin"].to_numpy(), rows["lang"].map(languages.index).to_numpy()), rows["n"].to_numpy())
    space = _trigrams(np.full(3, 32, np.uint8))[0]
    counts[space] = 1  # between words: says nothing
    table = np.log(counts / counts.sum(axis=0))
    table[space] = 0
    return LanguageModel(languages, np.ascontiguousarray(table.T, np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", into: str = "language") -> DataFrame:
    """``docs`` with a struct column ``into`` of (lang, score, languages); see ``LanguageModel.detect``."""
    return docs.withColumn(into, model.detect()(F.col(text)))


def _model_of_documents(docs: DataFrame) -> LanguageModel:
    return fit_languages(docs.where(remainder("doc_id", 3) != 1))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, from a model that has seen two thirds of the labelled ones.

    ``held_out`` marks the documents that the model has not learned from.
    """
    docs = read(spark, root, "documents")
    found = identify_languages(docs.select("doc_id", "text"), _model_of_documents(docs))
    return found.select(
        "doc_id", F.coalesce(remainder("doc_id", 3) == 1, F.lit(False)).alias("held_out"),
        F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"),
        F.col("language.languages").alias("languages"))


def keep_identified(docs: DataFrame, min_share: float = 0.3) -> DataFrame:
    """The documents with a main language: texts without letters go, and those in which no language holds ``min_share``."""
    rows = docs.select(F.struct("*").alias("row"))
    found = rows.withColumn("language", _model_of_documents(docs).detect()(F.col("row.text")))
    return found.where((F.col("language.lang") != UNDETERMINED) & (F.col("language.score") >= min_share)).select("row.*")
