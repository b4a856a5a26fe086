"""URL filtering by host and path rules, matched as hashed expressions.

A URL is expanded into expressions: each suffix of its host joined with each
prefix of its path that a rule could have. Expressions and rules meet on a
short prefix of their digests; the full digests then confirm the match, and
the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcycle.llm.tables import broadcast_if_small, read, stored

#: (host, path, verdict). A rule holds for its host with all subdomains, and for paths that start with its path.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
DEFAULT = "allow"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z as a-z; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules as a table for ``judge_urls``."""
    return spark.createDataFrame(rules, "host string, path string, verdict string")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = DEFAULT) -> DataFrame:
    """``pages`` with a struct column ``judged`` of (host, path, rule, verdict).

    The longest matching rule decides; of equally long ones that with the longer
    host, and of one rule with two verdicts ``block``. URLs that no rule fits,
    NULL and those without ``://`` among them, have no rule and the ``default``.
    """
    known = stored(rules.where("host IS NOT NULL AND path IS NOT NULL").groupBy("host", "path").agg(F.max("verdict").alias("verdict")).select(
        F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), F.length("path").alias("path_length"),
        "verdict", _digest(F.col("host"), F.col("path")).alias("digest")).withColumn("short", F.substring("digest", 1, 8)))
    lengths = sorted(r[0] for r in known.select("path_length").distinct().collect())  # at most the length of the longest path

    urls = pages.select(F.col(url).alias("url")).distinct()
    parts = urls.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.array_compact(F.array(*(F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths)))
    expressions = (
        parts.where("host != ''").select("url", F.explode(hosts).alias("host"), paths.alias("paths"))
        .select("url", "host", F.explode("paths").alias("path"))
        .select("url", _digest(F.col("host"), F.col("path")).alias("own")).withColumn("short", F.substring("own", 1, 8)))
    best = expressions.join(broadcast_if_small(known), "short").where("own = digest").groupBy("url").agg(
        F.max(F.struct(F.length("rule").alias("length"), "host_length", "rule", "verdict")).alias("best"))
    rows = pages.select(F.struct("*").alias("_row")).join(best, F.col(f"_row.{url}") == F.col("url"), "left")
    return rows.select("_row.*", F.struct(
        url_host(F.col(f"_row.{url}")).alias("host"), url_path(F.col(f"_row.{url}")).alias("path"),
        F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")).alias("judged"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the rules allow or block every page's URL."""
    pages = read(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, RULES)).select("page_id", "judged.*")
