"""The main text of web pages, found where most pages of their host have it.

1. A parser reads each page's blocks of text and the containers around them. Every container gets a score: the
   text outside links that it holds directly counts in full, text further down counts less with each level.
2. The best container of a page votes for its path. A path is written in general terms, the tags and the class
   words without digits, so that the pages of one template share it. Votes are added up per host by Spark.
3. Each page is read again. Of the host's paths that the page has, the one with the most votes says which
   containers hold the text. A page that has none of them uses its own best one.

Menus, headers, footers, sidebars, notices, adverts, forms and reader comments are known by their tags, roles
and class words, and never count as text. A header inside an article belongs to it.

A null or empty page has an empty text. Repeated rows are pages of their own, and each has a vote. A page without
a host votes with the others that have none.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierhouse.llm.frames import settle
from tierhouse.sources.tables import read_table

# Paths that a host may have. Pages with other paths use their own best container.
HOST_PATHS = 20
# Hosts with their paths that are sent to every executor; more are joined by a shuffle.
BROADCAST_BYTES = 64_000_000
# What text counts one level further up.
FURTHER = 0.8
# Containers nested deeper are taken as part of the one around them.
DEEPEST = 60

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form frameset h1 h2 h3 h4 h5 h6 head header hgroup html legend li main menu nav ol option p pre search section summary "
    "table tbody td tfoot th thead title tr ul".split())
# Blocks that hold text but are no containers of an article.
_LEAVES = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup legend li ol p pre summary table tbody td "
    "tfoot th thead tr ul".split())
_IN_HEAD = frozenset("base link meta noscript script style template title".split())
# A paragraph goes on where one of these starts.
_IN_P = frozenset("body caption dd dt figcaption head html legend li option summary tbody td tfoot th thead title tr".split())
# Elements that end where one of the same kind starts, and those that start a new level of them.
_ENDS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr", "td": "td th", "th": "td th", "option": "option"}
_LEVELS = frozenset("ul ol menu dl table".split())

_NO_TEXT = frozenset(
    "head title script style noscript template iframe object svg math canvas audio video form button select textarea "
    "nav footer aside dialog search".split())
_NO_TEXT_ROLES = frozenset(
    "navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar".split())
# Words of class names and ids that mark something else than the main text.
_NO_TEXT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar footer masthead cookie cookies consent gdpr notice popup modal newsletter subscribe "
    "signup login share sharing social related recommended comment comments disqus replies respond pagination pager toolbar".split())
# `no-ads` and `with-sidebar` say what is around the text.
_NOT_ITSELF = frozenset("no not has have with without show hide".split())
_WORDS = re.compile(r"[a-z]+")
_PLAIN_NAME = re.compile(r"[a-z_-]+")


class Page(HTMLParser):
    """The containers and text blocks of a page."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        # Per open element: its tag, its container, and whether its text is left out.
        self.open: list[tuple[str, int, bool]] = []
        self.opened: Counter[str] = Counter()
        # Per container: the one around it, its path and depth, and whether it is an article.
        self.above, self.paths, self.depth, self.article = [-1], [""], [0], [False]
        self.blocks: list[tuple[int, str]] = []
        self.scores: defaultdict[int, float] = defaultdict(float)
        self.text: list[str] = []
        self.linked = 0
        # A comment or a tag that never ends has no text.
        for start, end in (("<!--", "-->"), ("<", ">")):
            at = html.rfind(start)
            if at >= 0 and html.find(end, at) < 0 and (start != "<" or html[at + 1:at + 2].isalpha() or html[at + 1:at + 2] in ("/", "!")):
                html = html[:at]
        self.feed(html)
        self.close()
        self._end_block()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` as a comment, whatever it says."""
        return self.rawdata.find(">", i) + 1 or -1

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            container = self.open[-1][1] if self.open else 0
            self.blocks.append((container, text))
            score = float(max(len(text) - self.linked, 1))
            while container >= 0:
                self.scores[container] += score
                score *= FURTHER
                container = self.above[container]
        self.text, self.linked = [], 0

    def _left_out(self, tag: str, attributes: dict[str, str | None], container: int) -> bool:
        if tag in _NO_TEXT or (attributes.get("role") or "").lower() in _NO_TEXT_ROLES or "hidden" in attributes:
            return True
        if tag in ("html", "body", "main", "h1"):
            return False
        if tag == "header":
            return not self.article[container]
        for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower().split():
            words = _WORDS.findall(name)
            if not _NO_TEXT_WORDS.isdisjoint(words) and words[0] not in _NOT_ITSELF and (tag != "article" or len(words) == 1):
                return True
        return False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open and self.open[-1][0] == "head" and tag not in _IN_HEAD:
            self._close("head")
        if tag in _VOID:
            if tag == "hr":
                self._close("p")
                self._end_block()
            self.text.append(" ")
            return
        if tag in _BLOCKS:
            if tag not in _IN_P:
                self._close("p")
            for other in _ENDS.get(tag, "").split():
                self._close(other)
            self._end_block()
        _, container, left_out = self.open[-1] if self.open else ("", 0, False)
        attributes = dict(attrs)
        left_out = left_out or self._left_out(tag, attributes, container)
        if (tag in _BLOCKS and tag not in _LEAVES and not left_out and not self.article[container]
                and self.depth[container] < DEEPEST):
            names = sorted(set(filter(_PLAIN_NAME.fullmatch, (attributes.get("class") or "").lower().split())))
            self.above.append(container)
            self.paths.append(f"{self.paths[container]}/{'.'.join([tag, *names])}")
            self.depth.append(self.depth[container] + 1)
            self.article.append(tag == "article")
            container = len(self.paths) - 1
        self.open.append((tag, container, left_out))
        self.opened[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` and what is open inside it, unless it lies outside the present level."""
        if not self.opened[tag]:
            return
        for i in range(len(self.open) - 1, -1, -1):
            other = self.open[i][0]
            if other == tag:
                if tag in _BLOCKS:
                    self._end_block()
                self.opened.subtract(t for t, *_ in self.open[i:])
                del self.open[i:]
                return
            if other in _BLOCKS if tag not in _BLOCKS else other in _LEVELS and tag in _ENDS or other in ("td", "th") and tag == "p":
                return

    def handle_endtag(self, tag: str) -> None:
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.text.append(data)
            self.linked += len(data) if self.opened["a"] else 0

    def best_path(self) -> str | None:
        """Path of the container with the highest score; of equal ones the innermost."""
        return self.paths[max(self.scores, key=lambda c: (self.scores[c], c))] if self.scores else None

    def main_text(self, host_paths: list[str]) -> str:
        """The text in the containers of the first of `host_paths` that holds any, or else of the best path here."""
        holding = {self.paths[c] for c in self.scores}
        path = next((p for p in host_paths if p in holding), self.best_path())
        inside: list[bool] = []
        for own, above in zip(self.paths, self.above):
            inside.append(own == path or (above >= 0 and inside[above]))
        return "\n\n".join(text for c, text in self.blocks if inside[c])


def _best_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"host": batch["host"], "path": [Page(h).best_path() if h else None for h in batch["html"]]})


def _main_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        paths = [[] if p is None else list(p) for p in batch["paths"]]
        batch["text"] = [Page(h).main_text(p) if h else "" for h, p in zip(batch["html"], paths)]
        batch["n_chars"] = batch["text"].str.len()
        yield batch[["page_id", "url", "text", "n_chars"]]


def host_paths(pages: DataFrame, most: int = HOST_PATHS) -> DataFrame:
    """Per host of `pages` (host, html) the paths that most of its pages vote for, the commonest first."""
    first = Window.partitionBy("host").orderBy(F.desc("count"), "path")
    return (
        pages.select("host", "html").mapInPandas(_best_paths, "host string, path string")
        .where(F.col("path").isNotNull()).groupBy("host", "path").count()
        .withColumn("place", F.row_number().over(first)).where(F.col("place") <= most)
        .groupBy("host").agg(F.sort_array(F.collect_list(F.struct("place", "path")))["path"].alias("paths"))
    )


def extract_main_texts(
    pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html", broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """One row per row of `pages`: page_id, url, text (blocks parted by an empty line) and n_chars."""
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    pages = pages.select(
        F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).cast("string").alias("html"), host.alias("host"))
    hosts = settle(host_paths(pages))
    size = hosts.agg(F.sum(F.octet_length("host") + F.octet_length(F.concat_ws("/", "paths")))).first()[0] or 0
    id_type = pages.schema["page_id"].dataType.simpleString()
    return (
        pages.join(F.broadcast(hosts) if size <= broadcast_bytes else hosts, "host", "left")
        .select("page_id", "url", "html", "paths")
        .mapInPandas(_main_texts, f"page_id {id_type}, url string, text string, n_chars long")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Job: the main text of every page of a folder."""
    return extract_main_texts(read_table(spark, folder, "pages"))
