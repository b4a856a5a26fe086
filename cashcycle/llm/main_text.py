"""Main text of web pages, by consensus among the pages of a host.

Each page names the container that holds most of its text, as a path of tags
and classes with numbers generalised. The pages of a host vote; the text is
then taken from the containers on the winning path. A page that has none, for
instance of another layout, keeps its own choice.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashcycle.llm.tables import broadcast_if_small, read, stored
from cashcycle.llm.url_rules import url_host

#: Elements that never hold article text.
ASIDE = frozenset("aside button canvas dialog fieldset footer form head header iframe menu nav noscript object script select style svg template textarea".split())
#: Elements that group blocks; they make up the paths.
CONTAINERS = frozenset("article body center div main section table tbody td tr".split())
#: Other elements that begin and end a block of text.
BLOCKS = frozenset("address blockquote br caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol option p pre summary th thead tfoot title ul".split())
#: Words of a class or id that mark what is not the article.
MARKERS = frozenset(
    "ad ads adbox advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices notification paywall popup "
    "promo promoted related respond search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split())
MOST = 0.75
_ENDS = (".", "!", "?", ":", "…", '"', "”", "»", "。", "！", "？", "।", "؟")
_ARTICLE = re.compile(r"/(article|main)[^/]*$")
_PARTS = re.compile(r"[^a-z]+")
_NUMBERS = re.compile(r"\d+")


class _Page(HTMLParser):
    """Blocks of article text in page order, each with the containers around it."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[tuple[int, ...], str]] = []
        self._prose: dict[int, int] = {}  # headings and sentences in paragraphs by container
        self._block = ""
        self.paths: list[str] = [""]  # of container k; 0 is the page
        self._open: list[tuple[str, int | None]] = []  # tag and container number; None: not part of the article
        self._inside: tuple[int, ...] = (0,)
        self._aside = 0
        self._text: list[str] = []
        self.feed(html)
        self.close()
        self._flush()

    def _flush(self) -> None:
        if self._text:
            words = "".join(self._text).split()
            self._text = []
            if words:
                self.blocks.append((self._inside, " ".join(words)))
                if self._block == "h1" or self._block == "p" and words[-1].endswith(_ENDS):
                    for k in self._inside:
                        self._prose[k] = self._prose.get(k, 0) + 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        container = tag in CONTAINERS
        if not (container or tag in ASIDE or tag in BLOCKS or attrs):
            return
        names = " ".join(v for k, v in attrs if k in ("class", "id") and v).lower() if attrs else ""
        aside = tag in ASIDE or tag not in ("html", "body") and names and not MARKERS.isdisjoint(_PARTS.split(names))
        if container or aside or tag in BLOCKS:
            self._flush()
            self._block = self._block if tag in _VOID else tag
        if aside and tag not in _VOID:
            self._open.append((tag, None))
            self._aside += 1
        elif container:
            classes = ".".join(sorted(_NUMBERS.sub("#", next((v for k, v in attrs if k == "class" and v), "")).split()))
            self.paths.append(f"{self.paths[self._inside[-1]]}/{tag}{'.' * bool(classes)}{classes}")
            self._open.append((tag, len(self.paths) - 1))
            self._inside += (len(self.paths) - 1,)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ASIDE or tag in CONTAINERS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag in CONTAINERS:
            self._flush()
            self._block = ""
        if any(t == tag for t, _ in self._open):
            self._flush()
            while True:
                name, number = self._open.pop()
                if number is None:
                    self._aside -= 1
                else:
                    self._inside = self._inside[:-1]
                if name == tag:
                    break

    def handle_data(self, data: str) -> None:
        if not self._aside:
            self._text.append(data)

    def main_path(self) -> str:
        """The path of the innermost container with most of the text; an ``article`` or ``main`` is not looked into.

        Where neither of them holds most of the text, a container stays whole
        if its heading or sentences would be left outside the one within.
        """
        sizes: dict[int, int] = {0: 0}
        children: dict[int, set[int]] = {}
        for inside, text in self.blocks:
            for outer, k in zip((None, *inside), inside):
                sizes[k] = sizes.get(k, 0) + len(text)
                if outer is not None:
                    children.setdefault(outer, set()).add(k)
        at = 0
        named = any(_ARTICLE.search(self.paths[k]) and size >= MOST * sizes[0] for k, size in sizes.items())
        while not _ARTICLE.search(self.paths[at]) and children.get(at):
            by_path: dict[str, int] = {}
            for k in children[at]:
                by_path[self.paths[k]] = by_path.get(self.paths[k], 0) + sizes[k]
            path, size = max(by_path.items(), key=lambda x: (x[1], x[0]))
            within = sum(self._prose.get(k, 0) for k in children[at] if self.paths[k] == path)
            if size < MOST * sizes[at] or not named and within < self._prose.get(at, 0):
                break
            at = max((k for k in children[at] if self.paths[k] == path), key=lambda k: (sizes[k], -k))
        return self.paths[at]

    def text(self, path: str) -> str:
        """The text in the containers on ``path``, or on the page's own main path if it has none there."""
        for chosen in (path, self.main_path()):
            own = [text for inside, text in self.blocks if any(self.paths[k] == chosen for k in inside)]
            if own:
                return " ".join(own)
        return ""


_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())


def _name_paths(pages: pa.Array) -> pa.Array:
    return pa.array([(p := _Page(html or "")).main_path() if html and html.strip() else None for html in pages.to_pylist()], pa.string())


def _take_texts(pages: pa.Array, paths: pa.Array) -> pa.Array:
    return pa.array([_Page(html).text(path or "") if html else "" for html, path in zip(pages.to_pylist(), paths.to_pylist())], pa.string())


for _f in (_name_paths, _take_texts):
    _f.__annotations__ = dict.fromkeys(_f.__code__.co_varnames[:_f.__code__.co_argcount], pa.Array) | {"return": pa.Array}


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` with a string column ``main_text``: empty for pages without any, and for NULL.

    Hosts come from the URL; pages without one vote together. Of paths with
    equally many votes the longest wins, then the last in code point order.
    """
    host = url_host(F.col(url))
    votes = pages.select(host.alias("host"), F.arrow_udf(_name_paths, "string")(F.col(html)).alias("path")).groupBy("host", "path").count()
    best = stored(votes.where("path IS NOT NULL").groupBy("host").agg(F.max(F.struct("count", F.length("path").alias("n"), "path")).alias("x"))
                  .select(F.col("host").alias("_host"), F.col("x.path").alias("_path")))
    rows = pages.select(F.struct("*").alias("_row"), host.alias("_of")).join(broadcast_if_small(best), F.col("_of") == F.col("_host"), "left")
    return rows.select("_row.*", F.arrow_udf(_take_texts, "string")(F.col(f"_row.{html}"), F.col("_path")).alias("main_text"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's main text and its length."""
    texts = extract_main_text(read(spark, root, "pages"))
    return texts.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
