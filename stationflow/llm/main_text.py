"""Main text of web pages by tag-path ratios.

Every block of text on a page belongs to a root-to-leaf tag path. Text length, without links, and punctuation are
summed per path and divided by the path's number of blocks: article paragraphs share a path with long, punctuated
blocks, while menus and footers share paths with short, bare ones. Both ratios are smoothed over neighbouring paths in
page order and multiplied; all blocks on paths above the page's threshold are content. Element names, such as
``article`` or a class ``comments``, only weigh the paths. Headlines and short blocks beside the content are added.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var".split()
)
UNSEEN = frozenset(
    "head title script style noscript template iframe object svg math canvas audio video map datalist".split()
)
#: Elements that rarely hold article text.
APART = frozenset("nav footer aside form button select textarea dialog menu".split())
APART_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
#: Words of a class or id that mark an element as something other than the article.
APART_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login search nav navbar "
    "navigation menu breadcrumb breadcrumbs sidebar aside footer masthead comment comments commentlist reply replies "
    "disqus share sharing social related recommended recommendations widget toolbar pagination pager".split()
)
#: Those of them that name parts of an article too.
AMBIGUOUS = frozenset("related recommended recommendations search share social widget alert overlay reply replies".split())
#: A start tag of the key ends an open element of the values, as browsers read unclosed markup.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}
ENDS_P = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main "
    "menu nav ol p pre section table ul".split()
)
SCOPES = frozenset("table ul ol dl select article section div body html".split())
PUNCTUATION = re.compile(r"[.,;:!?…、。，！？]")
#: Elements that group blocks; a block's other elements, such as lists and quotes, belong to the text around them.
GROUPS = frozenset("div section article main body html nav footer aside form dialog menu".split())
#: Factor by which an article or main section raises a path, and by which marks lower it.
WEIGHT = 64
#: Characters of a block from which it is running text, which ambiguous words do not lower.
RUNNING = 200
#: Most characters and punctuation marks that count of a block, so that one huge block does not outdo all others.
MOST = (500, 10)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False)
class Element:
    tag: str
    parent: Element | None
    #: The number of the tag path.
    path: int
    unseen: bool
    #: What suggests that the element or one around it is not the article; in ``<>`` if that holds for long texts too.
    marks: frozenset[str]
    #: The innermost article around or at the element, else the outermost main section.
    section: Element | None = None


@dataclass
class Block:
    element: Element
    text: str
    linked: int


class PageParser(HTMLParser):
    """Collects a page's blocks of visible text with the element that holds each."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.top = Element("", None, 0, False, frozenset())
        self.paths: dict[tuple[int, str], int] = {}
        self.open: Counter[str] = Counter()
        self.parts: list[str] = []
        self.in_link, self.linked = False, 0

    def flush(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.blocks.append(Block(self.top, text, self.linked))
            self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        above, given = self.top, dict(attrs)
        if tag not in INLINE:
            self.flush()
            if tag in ENDS_P:
                self.end_open({"p"})
            elif tag in ENDS:
                self.end_open(ENDS[tag])
            above = self.top
        if tag in VOID:
            return
        if tag == "a":
            self.in_link = "href" in given
        marks, unseen = marks_of(tag, given, above), tag in UNSEEN or "hidden" in given
        if tag in INLINE:
            if not marks and not unseen:
                return
            self.flush()
        kind = re.sub(r"[\W\d_]+", "-", given.get("class") or "") if tag in GROUPS else ""
        path = self.paths.setdefault((above.path, f"{tag}.{kind}"), len(self.paths) + 1)
        self.top = Element(tag, above, path, above.unseen or unseen, above.marks | marks if marks else above.marks, above.section)
        if tag == "article" or (tag == "main" and not above.section):
            self.top.section = self.top
        self.open[tag] += 1

    def end(self, last: Element) -> None:
        """Ends an open element and all within it."""
        while self.top is not last.parent:
            self.open[self.top.tag] -= 1
            self.top = self.top.parent

    def end_open(self, tags: set[str]) -> None:
        """Ends the innermost open element of these tags, unless a new scope has begun since."""
        if not any(self.open[tag] for tag in tags):
            return
        at = self.top
        while at.parent and at.tag not in tags and at.tag not in SCOPES:
            at = at.parent
        if at.tag in tags:
            self.end(at)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a" or tag not in INLINE:
            self.in_link = False  # also of a link left open
        if self.open[tag] or tag not in INLINE:
            self.flush()
        if self.open[tag]:
            at = self.top
            while at.tag != tag:
                at = at.parent
            self.end(at)

    def handle_data(self, data: str) -> None:
        if not self.top.unseen:
            self.parts.append(data)
            self.linked += self.in_link * len(data.strip())

    def parse_html_declaration(self, i: int) -> int:
        """Reads sections such as ``<![if IE]>`` as comments, which they are in HTML."""
        return self.parse_bogus_comment(i) if self.rawdata.startswith("<![", i) else super().parse_html_declaration(i)

    def close(self) -> None:
        if self.rawdata.startswith("<!"):  # a comment that never ends
            self.rawdata = ""
        super().close()
        self.flush()


def name_mark(name: str) -> str | None:
    """The mark that a class or id gives."""
    words = {word.lower() for word in NAME_WORD.findall(name)} & APART_NAMES
    return None if not words else name if words <= AMBIGUOUS else f"<{name}>"


def marks_of(tag: str, given: dict[str, str | None], above: Element) -> frozenset[str]:
    """What marks an element as a menu, header, footer, notice, advert, form, comment section or the like."""
    if tag in ("html", "body", "main", "article"):
        return frozenset()
    names = [name for k in ("class", "id") for name in (given.get(k) or "").split()]
    marks = {mark for name in names if (mark := name_mark(name))}
    role = (given.get("role") or "").lower()
    if tag in APART or (tag == "header" and not above.section):
        marks.add(f"<{tag}>")
    if role in APART_ROLES:
        marks.add(f"<{role}>")
    return frozenset(marks)


def telling_marks(blocks: list[Block]) -> list[frozenset[str]]:
    """Each block's marks without those of wrappers: what holds most of the text says nothing about it."""
    within = [b for b in blocks if b.element.section] or blocks
    held: Counter[str] = Counter()
    for b in within:
        for mark in b.element.marks:
            held[mark] += len(b.text)
    total = sum(len(b.text) for b in within)
    wrappers = {mark for mark, length in held.items() if 4 * length >= 3 * total}
    return [b.element.marks - wrappers for b in blocks]


def on_content_paths(blocks: list[Block], marks: list[frozenset[str]]) -> list[bool]:
    """Whether each block's path reaches the page's threshold by its smoothed, multiplied and weighted ratios."""
    keys = [(b.element.path, m, b.element.section is not None) for b, m in zip(blocks, marks)]
    sums: dict[tuple, np.ndarray] = {}  # in page order
    for key, b in zip(keys, blocks):
        length, points = max(len(b.text) - b.linked, 0), len(PUNCTUATION.findall(b.text))
        sums[key] = sums.get(key, 0) + np.array([min(length, MOST[0]), min(points, MOST[1]) + 1, 1.0])
    ratios = np.array([x[:2] / x[2] for x in sums.values()])
    padded = np.pad(ratios, ((1, 1), (0, 0)), mode="edge")
    fused = ((padded[:-2] + 6 * ratios + padded[2:]) / 8).prod(axis=1)
    fused[ratios[:, 0] == 0] = 0  # nothing but links
    for i, (_, mark, inside) in enumerate(sums):
        if inside:
            fused[i] *= WEIGHT
        if any(m.startswith("<") for m in mark) or (mark and ratios[i, 0] < RUNNING):
            fused[i] /= WEIGHT
    least = min(fused.std(), fused.max() / 8)
    chosen = {key for key, x in zip(sums, fused) if x >= least}
    return [key in chosen for key in keys]


def group_of(at: Element) -> Element:
    """The innermost grouping element at or around an element."""
    while at.parent and at.tag not in GROUPS:
        at = at.parent
    return at


def main_text(page: str | None) -> str:
    """The article of one page, its blocks joined by one space; empty if there is none."""
    if not page:
        return ""
    parser = PageParser()
    parser.feed(page)
    parser.close()
    blocks = parser.blocks
    if not blocks:
        return ""
    marks = telling_marks(blocks)
    chosen = on_content_paths(blocks, marks)
    first, last = chosen.index(True), len(chosen) - chosen[::-1].index(True)
    around: dict[Element, frozenset[str]] = {}
    for b, m, content in zip(blocks, marks, chosen):
        if content:
            group = group_of(b.element)
            around[group] = around.get(group, frozenset()) | m
    headlines = [i for i in range(first) if blocks[i].element.tag == "h1" and not marks[i]]

    def beside(i: int) -> bool:
        """Whether a block that is no list of links stands among content, or is text of its own between content."""
        b, at = blocks[i], blocks[i].element
        group = group_of(at)
        if group is at and group not in around and at.parent and first < i < last:
            group = group_of(at.parent)
        linked = 2 * b.linked > len(b.text) and not re.fullmatch("h[1-6]", at.tag)
        return group in around and marks[i] <= around[group] and not linked

    return " ".join(b.text for i, b in enumerate(blocks) if chosen[i] or i in headlines[-1:] or beside(i))


@F.pandas_udf(StringType())
def main_texts(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in pages:
        yield batch.map(main_text, na_action=None)


def extract_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the column ``text`` added, or replaced, by the article in the column ``html``.

    Null and empty pages, and pages without visible text, give an empty text. Rows are independent of each other,
    so repeated pages give repeated rows and other columns pass through.
    """
    return pages.withColumn(text, main_texts(F.col(html)))
