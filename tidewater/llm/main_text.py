"""Main text of web pages from parser events, text-to-tag ratios and smoothing.

The standard library's parser turns a page into blocks of text (what lies between two
block-level tags).  A block's ratio is its text length over the tags it holds; menus
and link lists have low ratios, running text has high ones.  The ratios are smoothed
with a Gaussian, split into a low and a high cluster, and the regions of the page that
hold high blocks are its content.  Inside a content region short paragraphs and
headings stay, whatever their own ratio.  ``<article>`` and ``<main>`` only add weight:
their blocks count more, and around high blocks they keep short regions that are not links.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shared import table

# Elements whose text is never part of an article.
SKIPPED = frozenset("nav footer aside form script style noscript template head title button select textarea "
                    "iframe object svg canvas audio video dialog menu".split())
# Elements that flow inside a block of text.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLES = frozenset(("article", "main"))
CONTAINERS = frozenset(("body", "div", "section", "td"))
LISTS = frozenset(("ul", "ol"))
# How much more a ratio counts inside an article.
ARTICLE_WEIGHT = 2.0
# Words in class, id or role that mark page furniture.
FURNITURE = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|complementary|contentinfo|cookies?|footer|"
    r"header|menu|modal|navbar|nav|navigation|newsletter|notices?|popup|promo\w*|related|"
    r"shar(?:e|ing)|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?![a-z])", re.IGNORECASE)
COMMENTS = re.compile(r"(?<![a-z])(?:comments?|disqus|replies|respond)(?![a-z])", re.IGNORECASE)
# Names that speak of furniture without being it: layouts with or without a part, and headings of the text itself.
LAYOUT = re.compile(r"\b(?:no|not|has|with|without)[-_]|[-_](?:no|has|with|without)[-_]|"
                    r"\b(?:article|content|entry|post|story)[-_]+header\b", re.IGNORECASE)
UNFINISHED_TAG = re.compile(r"<[a-zA-Z/!?][^<>]*\Z")


class _Blocks(HTMLParser):
    """Collects ``(region, text, tags, linked, aside)`` per block; regions number the page's containers.

    ``linked`` is the share of link text, and ``aside`` the number of the outermost element
    around the block that is named like page furniture, or 0; ``articles`` has the outermost
    article of each region in one.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, str, int, float, int]] = []
        self.articles: dict[int, int] = {}
        self._open: list[tuple[str, bool, int, int]] = [("", False, 0, 0)]
        self._regions = 0
        self._asides = 0
        self._text: list[str] = []
        self._tags = 0
        self._in_link = False
        self._linked = 0

    def end_block(self) -> None:
        whole = "".join(self._text)
        text = " ".join(whole.split())
        if text:
            self.blocks.append((self._open[-1][2], text, self._tags, self._linked / len(whole), self._open[-1][3]))
            self._tags = 0
        self._text.clear()
        self._in_link, self._linked = False, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            if self._open[-1][0] in ("p", "li") and tag not in VOID:
                self._open.pop()  # a new block ends an open paragraph or list item
        self._tags += 1
        if tag in VOID:
            return
        if tag == "a":
            self._in_link = True
        if tag == "body":
            del self._open[1:]
        _, skipped, region, aside = self._open[-1]
        in_article = region in self.articles
        names = [n for k, v in attrs if v and k in ("class", "id", "role") for n in v.split() if not LAYOUT.search(n)]
        marks = " ".join(names) if tag not in ("html", "body", "article", "main") else ""
        furniture = bool(FURNITURE.search(marks))
        skip = (skipped or tag in SKIPPED or (tag == "header" and not in_article) or bool(COMMENTS.search(marks))
                or (furniture and tag in INLINE))
        if furniture and not skip and not aside:
            self._asides += 1
            aside = self._asides
        if tag in ARTICLES or tag in CONTAINERS or (tag in LISTS and in_article):
            self._regions += 1
            if tag in ARTICLES or in_article:
                self.articles[self._regions] = self.articles.get(region, self._regions)
            region = self._regions
        elif skip == skipped and aside == self._open[-1][3] and (tag in INLINE or tag in ("p", "li")):
            return  # it changes nothing, and its end tag is often missing
        self._open.append((tag, skip, region, aside))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self._tags += 1
        if tag == "a":
            self._in_link = False
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth][0] == tag:
                self.end_block()
                del self._open[depth:]
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1][1]:
            self._text.append(data)
            self._linked += len(data) * self._in_link


def smoothed(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """``ratios`` under a Gaussian of width ``sigma`` blocks; the ends repeat."""
    reach = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(np.pad(ratios, reach, mode="edge"), kernel / kernel.sum(), mode="valid")


def high_cluster(values: np.ndarray) -> np.ndarray:
    """True for the values of the upper of two clusters (all of them if they are equal)."""
    low, high = values.min(), values.max()
    for _ in range(20):
        upper = values >= (low + high) / 2
        if upper.all():
            return upper
        means = values[~upper].mean(), values[upper].mean()
        if means == (low, high):
            break
        low, high = means
    return upper


def _without_asides(blocks: list[tuple[int, str, int, float, int]]) -> list[tuple[int, str, int, float]]:
    """Drop furniture, unless one such element holds most of the page's text: then its name misleads."""
    sizes: Counter[int] = Counter()
    for _, text, _, _, aside in blocks:
        sizes[aside] += len(text)
    kept, waiting = [], 0
    for region, text, tags, linked, aside in blocks:
        waiting += tags
        if not aside or 2 * sizes[aside] > sizes.total():
            kept.append((region, text, waiting, linked))
            waiting = 0
    return kept


def main_text(html: str | None, sigma: float = 1.0) -> str:
    """The page's article as one line of text; empty for None and for pages without any."""
    parser = _Blocks()
    parser.feed(UNFINISHED_TAG.sub("", html or ""))
    parser.close()
    parser.end_block()
    blocks = _without_asides(parser.blocks)
    if not blocks:
        return ""
    articles = parser.articles
    ratios = np.array([len(text) / max(tags, 1) * (ARTICLE_WEIGHT if region in articles else 1.0)
                       for region, text, tags, _ in blocks])
    chosen = high_cluster(smoothed(ratios, sigma))
    regions = {block[0] for block, high in zip(blocks, chosen) if high}
    around = {articles[region] for region in regions if region in articles}
    plain: Counter[int] = Counter()
    for region, text, _, linked in blocks:
        plain[region] += len(text) * (0.5 - linked)
    regions |= {region for region, article in articles.items() if article in around and plain[region] > 0}
    return " ".join(block[1] for block in blocks if block[0] in regions)


def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(html) for html in pages.to_pylist()], pa.string())


def main_text_column(html: Column) -> Column:
    """``main_text`` of an HTML column."""
    return F.arrow_udf(_main_texts, "string")(html)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of ``pages`` and its length in characters.

    A null or empty page gives an empty text; repeated rows give a row each.
    """
    pages = table(spark, folder, "pages").select("page_id", "url", main_text_column(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
