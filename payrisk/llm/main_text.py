"""Main text of web pages, by minimum cut.

A page is cut into blocks of text. Each block's look says how likely it is content
or boilerplate; these costs tie it to the source or the sink of a graph. Edges between
neighbours and between blocks of one container make it dear to label them differently.
The minimum cut is the cheapest labelling of the whole page, so a short paragraph stays
with the article around it and a wordy notice stays with the menu around it.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|[^>]*(?:>|\Z))", re.S
)
_ATTRIBUTE = re.compile(r"([a-zA-Z-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Tags inside a line of text; all others begin a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Tags without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags whose content is no markup.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
#: Tags whose content is never shown as text of the page.
UNSEEN = RAW | frozenset("head noscript template svg math canvas audio video object select button datalist option map".split())
#: Tags that hold what surrounds an article.
AROUND = frozenset("nav footer aside form menu dialog fieldset".split())
#: Tags and parts of class names, ids and roles that mark an article.
ARTICLE = frozenset("article main".split())
ARTICLE_NAMES = frozenset("article content entry post story main body".split())
#: Parts of class names, ids and roles that mark boilerplate.
AROUND_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent contentinfo
    cookie cookies copyright discussion disqus feedback footer gdpr login masthead menu modal nav navbar navigation navigator
    newsletter notice notices notification overlay pager pagination popup promo promotion recommended related replies reply
    respond search share sharing shoutbox sidebar signup skip social sponsor sponsored subscribe teaser toolbar widget""".split()
)
#: Those of them that mark what readers wrote, which can be more than the article.
_READERS_NAMES = frozenset("comment comments discussion disqus replies reply respond".split())
#: Tags that hold one block; what they stand in is the container.
_TEXT_HOLDERS = frozenset("p li h1 h2 h3 h4 h5 h6 pre blockquote dt dd td th figcaption".split())
#: Tags that end an open tag of the same kind.
_SELF_CLOSING = frozenset("p li dt dd tr td th option".split())


@dataclass
class Mark:
    """An element that its name tells to be boilerplate, as far as its content agrees.

    Names also say what a page has besides: an article may be ``has-sidebar``, and a form
    may stand around a whole page. So a mark does not count on an element that holds the
    page's heading and a good part of its prose, or most of its prose and an article's name.
    """

    above: Mark | None
    weight: int
    article: bool
    prose: int = 0
    heading: bool = False
    around: int = 0

    def settle(self, all_prose: int) -> None:
        """Work out how many marks count, those above included."""
        holds_page = (self.heading and 5 * self.prose >= all_prose) or (self.article and 2 * self.prose > all_prose)
        self.around = (self.above.around if self.above else 0) + (0 if holds_page else self.weight)


@dataclass
class Block:
    """A run of text without a block tag inside, and what its place in the page says about it."""

    container: int
    inside_article: bool
    mark: Mark
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join(unescape("".join(self.parts)).split())


@dataclass
class _Open:
    tag: str
    number: int
    inside_article: bool
    mark: Mark
    unseen: bool


def _judge(tag: str, attributes: str, above: _Open) -> tuple[bool, Mark, bool]:
    """What an element is: inside an article or not, its mark of boilerplate or the one above, hidden or not."""
    article, unseen = above.inside_article, above.unseen or tag in UNSEEN
    article |= tag in ARTICLE
    around = int(tag in AROUND or (tag == "header" and not article))
    names: set[str] = set()
    if "=" in attributes or "hidden" in attributes:
        found = {m[0].lower(): m[1] or m[2] or m[3] for m in _ATTRIBUTE.findall(attributes)}
        names |= {p.lower() for k in ("class", "id", "role") for p in _NAME_PARTS.findall(found.get(k, ""))}
        if tag not in ("html", "body"):
            around += bool(names & AROUND_NAMES) or ("header" in names and not names & ARTICLE_NAMES and not article)
            article |= bool(names & ARTICLE_NAMES)
        bare = _ATTRIBUTE.sub("", attributes).lower().rstrip("/>").split()
        unseen |= "hidden" in bare or "hidden" in found or "display:none" in found.get("style", "").replace(" ", "").lower()
    own = (tag in ARTICLE or tag == "form" or bool(names & ARTICLE_NAMES)) and not names & _READERS_NAMES
    return article, Mark(above.mark, around, own) if around else above.mark, unseen


def blocks_of(html: str) -> list[Block]:
    """Blocks of text in page order. Unclosed and stray tags are taken as browsers mostly take them."""
    top = Mark(None, 0, False)
    stack, blocks, marks, count = [_Open("", 0, False, top, False)], [], [top], 0
    unclosed: Counter[str] = Counter()
    current: Block | None = None
    links = at = 0
    while at < len(html):
        match = _MARKUP.search(html, at)
        end = match.start() if match else len(html)
        if end > at and not stack[-1].unseen:
            text = html[at:end]
            if current is None:
                holder = stack[-2] if stack[-1].tag in _TEXT_HOLDERS else stack[-1]
                current = Block(holder.number, stack[-1].inside_article, stack[-1].mark)
                blocks.append(current)
            current.parts.append(text)
            letters = len(text.strip())
            current.linked += letters if links else 0
            current.mark.prose += 0 if links else letters
        if not match:
            break
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if tag == "br" and current is not None:
            current.parts.append(" ")
        if tag not in INLINE:
            current, links = None, 0
        if match[1]:
            if tag == "a":
                links = max(0, links - 1)
            while unclosed[tag]:
                ended = stack.pop().tag
                unclosed[ended] -= 1
                if ended == tag:
                    break
            continue
        if tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}[^>]*(?:>|\Z)", re.I).search(html, at)
            at = close.end() if close else len(html)
            continue
        if tag in EMPTY:
            continue
        links += tag == "a"
        if tag in INLINE and "=" not in match[3] and "hidden" not in match[3]:
            continue
        if tag in _SELF_CLOSING and stack[-1].tag == tag:
            unclosed[stack.pop().tag] -= 1
        count += 1
        stack.append(_Open(tag, count, *_judge(tag, match[3], stack[-1])))
        unclosed[tag] += 1
        if stack[-1].mark is not stack[-2].mark:
            marks.append(stack[-1].mark)
        stack[-1].mark.heading |= tag == "h1"
    for mark in reversed(marks[1:]):
        mark.above.prose += mark.prose
        mark.above.heading |= mark.heading
    for mark in marks:
        mark.settle(top.prose)
    return blocks


def leaning(block: Block, text: str) -> float:
    """How much a block looks like content: positive for content, negative for boilerplate."""
    words = text.count(" ") + 1
    ends = text[-1] in ".!?:;\"'”»"
    return (
        3.0 * block.inside_article
        - 9.0 * min(block.mark.around, 2)
        + min(words, 40) / 8
        + 0.4 * ends
        - 4.0 * min(1.0, block.linked / len(text))
        - 0.8
    )


def minimum_cut(leanings: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Label nodes so that leanings given up plus edges cut cost least; True is the side of positive leanings.

    Finds the maximum flow from nodes that lean one way to nodes that lean the other,
    by shortest paths first (Dinic's algorithm).
    """
    supply = [max(0.0, x) for x in leanings]
    demand = [max(0.0, -x) for x in leanings]
    near: list[list[int]] = [[] for _ in leanings]
    to: list[int] = []
    room: list[float] = []
    for a, b, weight in edges:
        near[a].append(len(to))
        near[b].append(len(to) + 1)
        to += [b, a]
        room += [weight, weight]
    least = 1e-9

    def levels() -> list[int]:
        level = [0 if s > least else -1 for s in supply]
        waiting = deque(i for i, s in enumerate(supply) if s > least)
        while waiting:
            a = waiting.popleft()
            for e in near[a]:
                if room[e] > least and level[to[e]] < 0:
                    level[to[e]] = level[a] + 1
                    waiting.append(to[e])
        return level

    while True:
        level = levels()
        if not any(d > least and n >= 0 for d, n in zip(demand, level)):
            return [n >= 0 for n in level]
        tried = [0] * len(near)
        for start in range(len(near)):
            path: list[int] = []
            while level[start] == 0 and supply[start] > least:
                at = to[path[-1]] if path else start
                if demand[at] > least:
                    flow = min(supply[start], demand[at], *(room[e] for e in path))
                    supply[start] -= flow
                    demand[at] -= flow
                    for e in path:
                        room[e] -= flow
                        room[e ^ 1] += flow
                    path = []
                    continue
                while tried[at] < len(near[at]):
                    e = near[at][tried[at]]
                    if room[e] > least and level[to[e]] == level[at] + 1:
                        path.append(e)
                        break
                    tried[at] += 1
                else:
                    if not path:
                        break
                    e = path.pop()
                    tried[to[e ^ 1]] += 1


def main_text(html: str | None, neighbours: float = 0.5, container: float = 0.7) -> str:
    """Main text of a page: its content blocks in page order, one to a line; empty if there are none."""
    blocks = [(b, t) for b in blocks_of(html or "") if (t := b.text())]
    edges = [(i, i + 1, neighbours) for i in range(len(blocks) - 1)]
    last: dict[int, int] = {}
    for i, (block, _) in enumerate(blocks):
        if block.container in last:
            edges.append((last[block.container], i, container))
        last[block.container] = i
    content = minimum_cut([leaning(b, t) for b, t in blocks], edges)
    return "\n".join(t for (_, t), kept in zip(blocks, content) if kept)


def with_main_text(pages: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """Add each page's main text, from the whole page. A null or empty page has an empty text; no row is dropped."""

    @F.pandas_udf("string")
    def extracted(values: pd.Series) -> pd.Series:
        return values.map(main_text)

    return pages.withColumn(name, extracted(F.coalesce(F.col(html), F.lit(""))))
