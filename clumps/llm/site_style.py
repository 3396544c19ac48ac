"""Main texts of web pages, by what a site's pages have in common.

The element trees of all pages of a host are merged into one style tree. Its nodes are
paths of elements with their classes. For every node, two entropies over the host's
pages tell how much its presentation (the elements below it) and its content
(the text below it) vary. Branches that look and read alike everywhere are of low
importance and are removed from each page. Elements that declare themselves as menus,
adverts and the like have no importance from the start, however much they vary.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from xxhash import xxh3_64_intdigest

from clumps.llm.text import annotate, slices, unused_name
from clumps.session import BROADCAST_BYTE_LIMIT, estimated_bytes, scratch_path

# Importance (0 to 1) below which a branch is removed, and the pages a branch must be on to be judged.
IMPORTANCE = 0.15
MIN_PAGES = 16

# Elements that never hold an article's text.
SIDE_ELEMENTS = set("aside button dialog footer form head iframe menu nav noscript object select svg template textarea".split())

# ARIA roles and class or id words of such elements.
SIDE_ROLES = set("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split())
SIDE_WORDS = set(
    "ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup promo promotion related respond share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)

# Elements whose text belongs to the block around them.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())

# Elements that may stand in a page's head; any other one ends it.
HEAD_ELEMENTS = set("base link meta noscript script style template title".split())

# Open elements that end where the next of their kind begins.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_WORD = re.compile(r"[a-z]+")

# A tag or comment that the end of the page cuts off.
_UNFINISHED = re.compile(r"<(?:!--(?:(?!-->).)*|[A-Za-z/!?][^<>]*)\Z", re.DOTALL)

_MASK = (1 << 64) - 1


class _Element:
    """An open or closed element: its node in the style tree, and digests of what is below it."""

    __slots__ = ("content", "last", "main", "node", "parent", "side", "style", "tag")

    def __init__(self, tag: str, node: int, parent: _Element | None, side: bool):
        self.tag, self.node, self.parent, self.side = tag, node, parent, side
        self.main = parent.main if parent else 0
        self.style = self.content = self.last = 0


class PageTree(HTMLParser):
    """The elements of one page and its blocks of text, in page order.

    Broken markup is read as browsers do: missing end tags are added, and stray ones ignored.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.top = self.root = _Element("", 0, None, False)
        self.elements: list[_Element] = []
        self.blocks: list[tuple[_Element, str]] = []
        self.pieces: list[str] = []
        self.feed(_UNFINISHED.sub("", html))
        self.close()
        self._end_block()
        while self.top is not self.root:
            self._leave()

    def _end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        self.pieces = []
        if text:
            self.blocks.append((self.top, text))
            self.top.content = (self.top.content * 31 + xxh3_64_intdigest(text)) & _MASK

    def _leave(self) -> None:
        element, above = self.top, self.top.parent
        above.content = (above.content * 31 + element.content) & _MASK
        # Repeated children count once, so that lists of any length look alike.
        if element.node != above.last:
            above.style = (above.style * 31 + element.node + element.style) & _MASK
            above.last = element.node
        self.top = above

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Sections such as CDATA are comments in HTML, whatever they are called.
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("script", "style"):
            return
        if tag in VOID:
            if tag not in INLINE:
                self.pieces.append(" ")
            return
        given = dict(attrs)
        words = _WORD.findall(f"{given.get('class') or ''} {given.get('id') or ''}".lower())
        main = tag in ("article", "main") or given.get("role") in ("article", "main")
        side = (
            tag in SIDE_ELEMENTS
            or given.get("role") in SIDE_ROLES
            or "hidden" in given
            or (tag not in ("html", "body") and not SIDE_WORDS.isdisjoint(words))
            or (tag == "header" and not self.top.main)
        )
        if tag in INLINE and not side:
            return
        self._end_block()
        while (
            self.top.tag in _SIBLINGS.get(tag, ())
            or (self.top.tag == "p" and tag not in INLINE)
            or (self.top.tag == "head" and tag not in HEAD_ELEMENTS)
        ):
            self._leave()
        node = xxh3_64_intdigest(" ".join((tag, *words)), seed=self.top.node)
        self.top = _Element(tag, node, self.top, side)
        self.elements.append(self.top)
        if main and not side:
            self.top.main = 2 if tag == "article" or self.top.main == 2 else 1
            # What holds the article is no side element, whatever its class says.
            above = self.top.parent
            while above:
                above.side &= above.tag in SIDE_ELEMENTS and above.tag != "form"
                above = above.parent

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # Browsers ignore the slash of elements that can have content.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in ("script", "style"):
            return
        element = self.top
        while element is not self.root and element.tag != tag:
            element = element.parent
        if element is self.root:
            if tag not in INLINE:
                self._end_block()
            return
        self._end_block()
        while self.top is not element:
            self._leave()
        self._leave()

    def handle_data(self, data: str) -> None:
        # The parser reads scripts and styles as plain data; a paragraph goes on after them.
        if self.cdata_elem not in ("script", "style"):
            self.pieces.append(data)

    def _outside(self, removed: set[int]) -> set[_Element]:
        """Side elements, those of ``removed`` nodes, and all elements in them."""
        outside: set[_Element] = set()
        for element in self.elements:
            if element.side or element.node in removed or element.parent in outside:
                outside.add(element)
        return outside

    def nodes(self) -> dict[int, tuple[int, int]]:
        """Style and content digests of the nodes outside side elements; elements of one node count together."""
        found: dict[int, tuple[int, int]] = {}
        side = self._outside(set())
        for e in self.elements:
            if e not in side:
                style, content = found.get(e.node, (0, 0))
                found[e.node] = (style * 31 + e.style) & _MASK, (content * 31 + e.content) & _MASK
        return found

    def main_text(self, removed: set[int]) -> str:
        """The blocks outside side elements and ``removed`` nodes; only the article's, if one is declared."""
        side = self._outside(set())
        kept = [(element, text) for element, text in self.blocks if element not in side]
        declared = max((element.main for element, _ in kept), default=0)
        kept = [(element, text) for element, text in kept if element.main == declared]
        outside = self._outside(removed) if removed else side
        important = [text for element, text in kept if element not in outside]
        # On a site of copies no text varies; its pages keep what they have.
        return " ".join(important or [text for _, text in kept])


def host(url: str) -> Column:
    """The lower-case host of an address, or null."""
    found = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.lower(F.nullif(found, F.lit("")))


def unimportant_nodes(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """Per host the nodes of its style tree that look and read alike on its pages: (host, removed).

    Only nodes on at least MIN_PAGES pages are judged. All counting is by node and digest,
    so that a host with very many pages is spread over the cluster.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            hosts, nodes, styles, contents = [], [], [], []
            for name, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                for node, (style, content) in PageTree(page).nodes().items():
                    hosts.append(name)
                    nodes.append(node)
                    styles.append(style)
                    contents.append(content)
            numbers = (pa.array(column, pa.uint64()).view(pa.int64()) for column in (nodes, styles, contents))
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), *numbers], names=["host", "node", "style", "content"])

    known = pages.select(host(url).alias("host"), F.col(html).alias("html")).where("host is not null and html is not null")
    found = known.mapInArrow(digests, "host string, node long, style long, content long")
    digest = F.posexplode(F.array("style", "content")).alias("kind", "digest")
    counts = found.select("host", "node", digest).groupBy("host", "node", "kind", "digest").count()
    # Entropy as a share of the highest possible one, where all pages differ.
    pages_with, repeats = F.sum("count"), F.sum(F.col("count") * F.log("count"))
    entropy = counts.groupBy("host", "node", "kind").agg(pages_with.alias("n"), (1 - repeats / pages_with / F.log(pages_with)).alias("entropy"))
    importance = entropy.where(F.col("n") >= MIN_PAGES).groupBy("host", "node").agg(F.max("entropy").alias("importance"))
    return importance.where(F.col("importance") < IMPORTANCE).groupBy("host").agg(F.collect_list("node").alias("removed"))


def extract_main_text(pages: DataFrame, name: str = "text", html: str = "html", url: str = "url") -> DataFrame:
    """``pages`` with the main text of their html in the column ``name``; a column of that name is replaced.

    White space counts as one space, also between blocks. A null or empty page has an
    empty text. Pages whose address is null or has no host are judged by their own elements only.
    """
    spark = pages.sparkSession
    path = scratch_path(spark, "unimportant-nodes")
    unimportant_nodes(pages, html, url).write.parquet(path)
    sites = spark.read.parquet(path)
    size = estimated_bytes(sites)
    if size is not None and size <= BROADCAST_BYTE_LIMIT // 4:
        sites = F.broadcast(sites)
    own, removed = unused_name(pages, "host"), unused_name(pages, "removed")
    sites = sites.withColumnsRenamed({"host": own, "removed": removed})
    joined = pages.withColumn(own, host(url)).join(sites, own, "left")

    def texts(batch: pa.RecordBatch) -> list[str]:
        rows = zip(batch.column(html).to_pylist(), batch.column(removed).to_pylist())
        return [PageTree(page or "").main_text({node & _MASK for node in nodes or ()}) for page, nodes in rows]

    return annotate(joined, name, StringType(), texts, text=html).drop(own, removed)
