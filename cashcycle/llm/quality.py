"""Line-first cleaning: each line is judged on its own, and a document by how much of it is left.

All rules are expressions over the lines and words of one row, so documents
are read once and nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcycle.llm.contamination import with_value
from cashcycle.llm.tables import read

#: A line of prose ends with one of these.
ENDS = (
    ".", "!", "?", ":", ";", ",", "…", '"', "'", "”", "’", "»", ")", "。", "！", "？", "：", "；", "，", "．", "」", "』", "）", "।", "॥", "؟", "؛", "،", "۔",
    "։", "።", "။", "។",
)
#: Marks that end a sentence inside a line.
STOPS = (". ", "。", "！", "？", "। ", "؟ ", "۔ ", "። ", "။", "។")
#: Marks between the entries of a menu or a breadcrumb trail.
SEPARATORS = (" | ", " » ", " › ", " > ", " • ", " · ")
#: Phrases of notices and site furniture, in lower case.
BOILERPLATE = (
    "accept cookies", "all rights reserved", "cookie policy", "enable javascript", "javascript is disabled", "lorem ipsum",
    "privacy policy", "sign up for our newsletter", "terms of service", "terms of use", "use of cookies",
    "alle rechte vorbehalten", "tous droits réservés", "todos los derechos reservados", "todos os direitos reservados",
    "tutti i diritti riservati", "все права защищены", "版权所有", "無断転載を禁じます", "جميع الحقوق محفوظة",
)
MAX_MARKS = 0.1  # of a line's characters
MIN_KEPT = 0.5  # of a document's characters
_PLACE = (1 << 30) - 1  # more words than the longest string holds


def tokens(text: Column) -> Column:
    """Words between ASCII white space."""
    return F.array_remove(F.split(text, r"[ \t-\r]+"), "")


def _any(tests: list[Column]) -> Column:
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def line_passes(line: Column, symbols: Column) -> Column:
    """Whether a line of ``symbols`` symbol characters is prose by the punctuation, navigation and boilerplate rules.

    Prose has a sentence end in it or some punctuation at its end, and few
    marks; it has no menu separators and none of the phrases of notices. A blank line passes.
    """
    def rules(plain: Column) -> Column:
        marks = symbols + F.length(plain) - F.length(F.replace(plain, F.lit("!"), F.lit("")))
        sentence = F.right(plain, F.lit(1)).isin(*ENDS) | _any([F.contains(plain, F.lit(s)) for s in STOPS])
        navigation = _any([F.contains(plain, F.lit(s)) for s in SEPARATORS])
        notice = with_value(F.lower(plain), lambda low: _any([F.contains(low, F.lit(b)) for b in BOILERPLATE]))
        return (plain == "") | (sentence & (marks <= MAX_MARKS * F.length(plain)) & ~navigation & ~notice)

    return with_value(F.trim(line), rules)


def _add_repeated_words(rows: DataFrame, words: str, into: str) -> DataFrame:
    """Add the number of words inside windows of three that the list ``words`` holds twice or more.

    Window hashes are sorted with their places, the place in the lower bits, so
    that plain numbers are sorted. Windows that lie as near to a neighbour as
    equal hashes do are compared by their full hashes; what the equal ones cover is added up.
    Each step reads the one before more than once, so it stands in a column of its own.
    """
    w, key, near, at = (F.col(c) for c in (words, "_keys", "_near", "_at"))
    window = lambda i: F.xxhash64(F.element_at(w, i), F.element_at(w, i + 1), F.element_at(w, i + 2))
    keys = F.transform(F.sequence(F.lit(1), F.size(w) - 2), lambda i: F.shiftright(window(i), 1).bitwiseAND(~_PLACE).bitwiseOR(i.cast("long")))
    meets = F.filter(key, lambda x, i: (F.get(key, i + 1) - x <= _PLACE) | (x - F.get(key, i - 1) <= _PLACE))
    full = F.sort_array(F.transform(meets, lambda x: with_value(
        x.bitwiseAND(_PLACE).cast("int"), lambda i: F.struct(window(i).alias("h"), i.alias("i")))))
    equal = lambda x, y: (x["h"] == y["h"]).eqNullSafe(True)
    places = F.sort_array(F.transform(
        F.filter(near, lambda x, i: equal(x, F.get(near, i - 1)) | equal(x, F.get(near, i + 1))), lambda x: x["i"]))
    covered = F.aggregate(F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3)))),
                          F.lit(0), lambda a, x: a + x)
    return (
        rows.withColumn("_keys", F.when(F.size(w) > 2, F.sort_array(keys))).withColumn("_near", full).withColumn("_at", places)
        .withColumn(into, F.coalesce(covered, F.lit(0)).cast("long")).drop("_keys", "_near", "_at"))


def clean_lines(docs: DataFrame, text: str = "text", min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """``docs`` with a struct column ``quality``: measures, verdicts and the cleaned text.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeated`` of them in repeated windows. ``kept``: not so, and at least
    half of the characters are in lines that pass. ``cleaned`` holds those
    lines. A NULL text has no words, fails and has no cleaned text. Every row is
    judged for itself.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.struct("*").alias("_row"), tokens(value).alias("_words"), F.transform(F.split(value, "\n"), lambda x: F.struct(
        x.alias("line"), F.regexp_count(x, F.lit(r"[#*$%&|<>]")).alias("symbols"))).alias("_lines"))
    rows = _add_repeated_words(rows, "_words", "_repeated")
    good = F.transform(F.filter("_lines", lambda x: line_passes(x["line"], x["symbols"])), lambda x: x["line"])
    filled = F.filter("_lines.line", lambda x: F.rlike(x, F.lit(r"[^ \t-\r]")))
    total = lambda parts, size=F.length: F.aggregate(parts, F.lit(0), lambda a, x: a + size(x)).cast("long")
    rows = rows.select(
        "_row", "_repeated", F.size("_words").cast("long").alias("_n"), total(F.col("_words")).alias("_chars"),
        total(F.col("_lines.symbols"), lambda x: x).alias("_symbols"), good.alias("_good"), filled.alias("_filled"))
    failed = (F.col("_n") < min_words) | (F.col("_repeated") > max_repeated * F.col("_n"))
    enough = total(F.col("_good")) >= MIN_KEPT * total(F.col("_filled"))
    return rows.select("_row.*", F.struct(
        F.col("_n").alias("n_words"), F.col("_chars").alias("word_chars"), F.col("_symbols").alias("n_symbols"),
        (F.size("_filled") - F.size(F.array_distinct("_filled"))).cast("long").alias("n_dup_lines"), F.col("_repeated").alias("n_repeat_words"),
        failed.alias("base_failed"), (~failed & enough).alias("kept"),
        F.when(F.col(f"_row.{text}").isNotNull(), F.array_join("_good", "\n")).alias("cleaned")).alias("quality"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document, and the length of its cleaned text."""
    found = clean_lines(read(spark, root, "documents").select("doc_id", "text")).select("doc_id", "quality.*")
    return found.withColumn("cleaned_chars", F.length("cleaned").cast("long")).drop("cleaned")
