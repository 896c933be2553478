"""The main text of web pages, by composite text density (Sun, Song and Liao, 2011)."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.files import load_table

#: Elements that never hold the article.
DROPPED = frozenset("""
    head script style noscript template iframe svg canvas object nav aside footer button select textarea dialog menu
""".split())

#: What may stand in the head; anything else ends it, since its end tag is optional.
IN_HEAD = frozenset("base link meta noscript script style template title".split())

#: A class or id with one of these words marks what readers wrote below an article.
COMMENT_NAMES = frozenset("comment comments disqus respond".split())

#: A class or id with one of these words marks what surrounds an article.
DROPPED_NAMES = frozenset("""
    ad ads advert adverts advertisement banner promo sponsor sponsored cookie cookies consent notice popup modal
    sidebar menu nav navbar navigation breadcrumb breadcrumbs footer share sharing social related
    newsletter subscribe signup
""".split())

#: Next to these words, the others only say what a page has or allows.
STATE_NAMES = frozenset("has no not with without open opened closed enabled disabled on off allowed hide show".split())

#: Elements that read as text wherever they stand.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure hr section".split())

#: A parent of these is the frame of a page and no part of an article.
FRAME = frozenset("nav aside footer".split())

#: Elements that belong to the line of text around them.
INLINE = frozenset("""
    a abbr b bdi bdo big cite code del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr
""".split())

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: An opening tag of a key ends an open element of its values.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}


class _Tree(HTMLParser):
    """Block elements in page order, with the text and the links directly in each."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parent, self.chars, self.link_chars, self.tags, self.link_tags = [-1], [0], [0], [0], [0]
        self.pieces: list[tuple[int, str]] = []
        #: Open elements from the page inwards: tag, node, whether it is dropped, whether it lies in an article.
        self.open: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]
        self.count_open: Counter[str] = Counter()
        self.links = 0
        self.beside, self.articles, self.names, self.frames = [False], [], [""], {0}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1][0] == "head" and tag not in IN_HEAD:
            self._close(len(self.open) - 1)
        if tag in INLINE:
            self.tags[self.open[-1][1]] += 1
            if tag == "a":
                self.links += 1
                self.link_tags[self.open[-1][1]] += 1
            return
        if tag in VOID:
            self.pieces.append((self.open[-1][1], " "))
            return
        if self.open[-1][0] == "p" or self.open[-1][0] in ENDS.get(tag, ()):
            self._close(len(self.open) - 1)
        names = [set(re.split(r"[-_]+", name)) for k, v in attrs if k in ("class", "id") for name in (v or "").lower().split()]
        names = [name for name in names if tag not in ("html", "body", "article", "main") and not name & STATE_NAMES]
        _, above, dropped, in_article = self.open[-1]
        node = len(self.parent)
        if tag in FRAME or tag == "header" and not in_article:
            self.frames.add(above)
        dropped |= tag in DROPPED or tag == "header" and not in_article or any(name & COMMENT_NAMES for name in names)
        self.beside.append(tag == "form" or any(name & DROPPED_NAMES for name in names) or not in_article and tag == "div" and {"header"} in names)
        if tag in ("article", "main"):
            self.articles.append(node)
            in_article = True
        if tag in ("html", "body"):
            self.frames.add(node)
        self.parent.append(above)
        self.names.append(tag)
        for counts in (self.chars, self.link_chars, self.link_tags):
            counts.append(0)
        self.tags.append(1)
        self.open.append((tag, node, dropped, in_article))
        self.count_open[tag] += 1
        self.pieces.append((node, " "))

    def _close(self, depth: int) -> None:
        for tag, *_ in self.open[depth:]:
            self.count_open[tag] -= 1
        del self.open[depth:]
        self.links = 0
        self.pieces.append((self.open[-1][1], " "))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(self.links - 1, 0)
        elif self.count_open[tag]:
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth][0] == tag:
                    self._close(depth)
                    break

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self._close(len(self.open) - 1)
        _, node, dropped, _ = self.open[-1]
        if not dropped:
            self.pieces.append((node, data))
            size = len(data) - data.count(" ")
            self.chars[node] += size
            if self.links:
                self.link_chars[node] += size

    def drop_surroundings(self) -> None:
        """Empty forms and elements named as surroundings, but not those that hold the article or most of its text.

        The article is the ``article`` or ``main`` element in the fewest of them, or else the page.
        """
        nodes = range(1, len(self.parent))
        size, depth = self.chars[:], [0] * len(self.parent)
        for node in reversed(nodes):
            size[self.parent[node]] += size[node]
        for node in nodes:
            depth[node] = depth[self.parent[node]] + self.beside[node]
        article = min((n for n in self.articles if size[n]), key=lambda n: (depth[n], -size[n]), default=0)
        around, node = {article}, article
        while node > 0:
            node = self.parent[node]
            around.add(node)
        inside, gone = [n == article for n in range(len(size))], [False] * len(size)
        for node in nodes:
            above = self.parent[node]
            inside[node] |= inside[above]
            holds_it = node in around or inside[node] and 2 * size[node] > size[article]
            gone[node] = gone[above] or self.beside[node] and not holds_it
            if gone[node]:
                self.chars[node] = self.link_chars[node] = 0
        self.pieces = [(node, " " if gone[node] else text) for node, text in self.pieces]


def _density(chars: int, links: int, tags: int, link_tags: int, page_links: float) -> float:
    """Characters per tag, weighed down by the share of characters that are in links."""
    if not chars:
        return 0.0
    base = math.log(chars / max(chars - links, 1) * links + page_links * chars + math.e)
    weight = math.log(max(chars / max(links, 1) * max(tags, 1) / max(link_tags, 1), 1.0)) / math.log(max(base, 1.1))
    return chars / max(tags, 1) * weight


def _whole_article(tree: _Tree, node: int, totals: list[tuple[int, int, int, int]]) -> int:
    """The element that holds all of the article whose densest part is ``node``.

    That is the outermost ``article`` or ``main`` around it. Without one, it is
    the highest element below the frame of the page in which all that stands
    beside the densest part reads as text: headings, paragraphs and sections
    that do not consist of links.
    """
    way = [node]
    while way[-1] > 0:
        way.append(tree.parent[way[-1]])
    marked = [n for n in way if tree.names[n] in ("article", "main")]
    if marked:
        return marked[-1]
    inside = dict(zip(way[1:], way))
    foreign = {tree.parent[n] for n in range(1, len(totals)) if tree.parent[n] in inside and inside[tree.parent[n]] != n
               and totals[n][0] and (tree.names[n] not in TEXT_BLOCKS or 2 * totals[n][1] > totals[n][0])}
    for above in way[1:]:
        if above in tree.frames or above in foreign:
            break
        node = above
    return node


def main_text(html: str | None) -> str:
    """The article of a page as text: white space runs become one space, and so do the breaks between blocks.

    Scripts, menus, footers, adverts, forms and comments are left out by their
    elements and names, unless a form or named element holds the article. Among
    the rest, the node whose children have the largest sum of densities leads to
    the article, which is kept whole with its title and closing lines. The least
    density on the way from that node to the body is the threshold for further parts.
    """
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    tree.drop_surroundings()
    parent, count = tree.parent, len(tree.parent)
    totals = list(zip(tree.chars, tree.link_chars, tree.tags, tree.link_tags))
    for node in range(count - 1, 0, -1):
        totals[parent[node]] = tuple(map(sum, zip(totals[parent[node]], totals[node])))
    page_links = totals[0][1] / max(totals[0][0], 1)
    density = [_density(*t, page_links) for t in totals]
    sums, best = [0.0] * count, list(range(count))
    for node in range(1, count):
        sums[parent[node]] += density[node]
    for node in range(count - 1, 0, -1):
        if sums[best[node]] > sums[best[parent[node]]]:
            best[parent[node]] = best[node]
    node = best[0]
    threshold = density[node]
    while node > 0:
        node = parent[node]
        threshold = min(threshold, density[node])
    chosen = [False] * count
    chosen[_whole_article(tree, best[0], totals)] = True
    for node in range(1, count):
        if density[node] >= threshold > 0 and sums[best[node]] > 0:
            chosen[best[node]] = True
    for node in range(1, count):
        chosen[node] |= chosen[parent[node]]
    return " ".join("".join(text for node, text in tree.pieces if chosen[node]).split())


def extract_text(html: Column) -> Column:
    """The main text of each page; empty for null."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text, na_action=None)

    return extract(html)


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every row of ``pages``.

    Null and empty pages give an empty text. Repeated rows give repeated
    results; other columns are ignored.
    """
    found = pages.select("page_id", "url", extract_text(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def run_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page of the ``pages`` table."""
    return page_texts(load_table(spark, data_dir, "pages"))
