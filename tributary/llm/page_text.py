"""The main text of web pages, by a minimum cut between content and boilerplate.

A page is read as a row of text blocks. A small linear classifier gives each
block odds of being content, from its place in the document tree, its links
and its length. The odds become capacities to the two ends of a flow network;
neighbouring blocks, and successive blocks of one container, are tied to each
other. The minimum cut then is the cheapest labelling of all blocks together,
so a short paragraph follows its neighbours while an advert between them does
not.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that run on inside a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text a reader never sees as text.
HIDDEN = frozenset("head script style noscript template svg math iframe object select option textarea button".split())
#: Elements and words in class names or ids that mark what surrounds an article.
FURNITURE = frozenset("nav header footer aside form menu dialog".split())
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo promotion related reply replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Those of them that also hold articles or comments of others, each perhaps in an element of its own.
OTHERS_WORDS = frozenset("comment comments related reply replies respond promo promotion sponsor sponsored".split())
CONTENT = frozenset(("article", "main"))
CONTENT_WORDS = frozenset("article content entry main post story text".split())

#: Log-odds that a block is content.
BASE, IN_FURNITURE, NAMED_FURNITURE, IN_CONTENT, PARAGRAPH, LONG, LINKED = 0.0, -9.0, -3.5, 4.0, 1.0, 1.0, -4.0
#: What it costs to label neighbours, and successive blocks of a container, differently.
NEIGHBOURS, SAME_CONTAINER = 0.4, 0.6


@dataclass
class Block:
    text: str
    odds: float
    container: int


class _Blocks(HTMLParser):
    """Text blocks of a page in order. Elements left open end with the element around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        # Tag, number, number of its container, odds of its place, and whether an article inside is still no content.
        self.open: list[tuple[str, int, int, float, bool]] = []
        self.seen = self.hidden = self.linked = self.in_link = 0
        self.parts: list[str] = []

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            tag, _, container, place, _ = next((x for x in reversed(self.open) if x[0] not in INLINE), ("", 0, 0, BASE, False))
            paragraph = tag == "p" or re.fullmatch(r"h[1-6]", tag) is not None
            odds = place + PARAGRAPH * paragraph + LONG * (len(text) >= 80) + LINKED * min(1.0, self.linked / len(text))
            self.blocks.append(Block(text, odds, container))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE and tag != "br":
            self._end_block()
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        if tag == "p" and self.open and any(x[0] == "p" for x in self.open):
            self._close("p")
        place, firm = self._place(tag, set(re.split(r"[^a-z]+", " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower())))
        container = self.open[-1][2] if self.open else 0
        self.seen += 1
        inside = tag in INLINE or tag == "p" or re.fullmatch(r"h[1-6]", tag)
        self.open.append((tag, self.seen, container if inside else self.seen, place, firm))
        self.hidden += tag in HIDDEN
        self.in_link += tag == "a"

    def _place(self, tag: str, names: set[str]) -> tuple[float, bool]:
        """Odds of what is inside an element, and whether an article in it is still no content.

        Names of the whole page describe its layout, such as a sidebar on the
        right, and so may names of a wrapper around the article.
        """
        place, firm = self.open[-1][3:] if self.open else (BASE, False)
        if tag in ("html", "body"):
            return place, firm
        if tag in FURNITURE:
            return min(place, BASE) + IN_FURNITURE, True
        if names & FURNITURE_WORDS:
            return min(place, BASE) + NAMED_FURNITURE, firm or bool(names & OTHERS_WORDS)
        if tag == "main" or (tag == "article" and not firm):
            return BASE + IN_CONTENT, False
        return place + IN_CONTENT * (place == BASE and (tag in CONTENT or bool(names & CONTENT_WORDS))), firm

    def _close(self, tag: str) -> None:
        while self.open:
            last = self.open.pop()[0]
            self.hidden -= last in HIDDEN
            self.in_link -= last == "a"
            if last == tag:
                break

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        if any(x[0] == tag for x in self.open):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            self.linked += len(data) if self.in_link else 0

    def close(self) -> None:
        super().close()
        self._end_block()


def source_side(odds: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source in a minimum cut.

    A node with positive ``odds`` is joined to the source with that capacity,
    one with negative odds to the sink; ``ties`` join two nodes both ways.
    The flow is found in phases over shortest paths.
    """
    n = len(odds)
    source, sink = n, n + 1
    to: list[int] = []
    room: list[float] = []
    edges: list[list[int]] = [[] for _ in range(n + 2)]

    def join(a: int, b: int, forth: float, back: float) -> None:
        for start, end, capacity in ((a, b, forth), (b, a, back)):
            edges[start].append(len(to))
            to.append(end)
            room.append(capacity)

    for i, x in enumerate(odds):
        join(source, i, x, 0.0) if x > 0 else join(i, sink, -x, 0.0)
    for a, b, capacity in ties:
        join(a, b, capacity, capacity)
    while True:
        level, queue = {source: 0}, deque([source])
        while queue:
            at = queue.popleft()
            for e in edges[at]:
                if room[e] > 1e-9 and to[e] not in level:
                    level[to[e]] = level[at] + 1
                    queue.append(to[e])
        if sink not in level:
            return [i in level for i in range(n)]
        following, path = [0] * (n + 2), []
        while True:
            at = to[path[-1]] if path else source
            if at == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                path = path[: next(i for i, e in enumerate(path) if room[e] <= 1e-9)]
                continue
            while following[at] < len(edges[at]):
                e = edges[at][following[at]]
                if room[e] > 1e-9 and level.get(to[e]) == level[at] + 1:
                    path.append(e)
                    break
                following[at] += 1
            else:
                if not path:
                    break
                following[to[path.pop() ^ 1]] += 1


def page_text(html: str | None) -> str:
    """Main text of a page: its content blocks in order, one line each, with single spaces inside."""
    if not html:
        return ""
    reader = _Blocks()
    reader.feed(html)
    reader.close()
    blocks, last = reader.blocks, {}
    ties = [(i - 1, i, NEIGHBOURS) for i in range(1, len(blocks))]
    for i, block in enumerate(blocks):
        if block.container in last:
            ties.append((last[block.container], i, SAME_CONTAINER))
        last[block.container] = i
    kept = source_side([b.odds for b in blocks], ties)
    return "\n".join(b.text for b, keep in zip(blocks, kept) if keep)


def main_text(html: Column) -> Column:
    """Main text of a column of pages; empty for null or empty pages and for pages without content."""

    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        return pd.Series([page_text(p) for p in pages], dtype=object)

    return text(html)
