"""Main text of web pages by minimum-cut labelling.

A page is cut into blocks of text. Each block has a cost for being called content
and one for being called boilerplate; they become its capacities to the two
terminals of a graph. Blocks that follow each other, or lie in the same element,
are joined by edges that make it cheaper to label them alike. The minimum cut is
the cheapest labelling of the page as a whole.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tabprep.llm.storage import table

# Tags as browsers read them: a quote opens a value only right after "=", elsewhere it belongs to a name. Markup that
# isn't closed goes on to the page's end.
VALUE = r"""(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s"'>][^\s>]*+)"""
MARKUP = re.compile(
    r"""<!--.*?(?:--!?>|\Z)|<(?:[!?]|/[^a-zA-Z])[^>]*+(?:>|\Z)"""
    r"""|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)"""
    rf"""(?P<rest>(?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+{VALUE}?+)?+)*+)(?:>|\Z)""", re.S)
# Elements whose content isn't page text, up to their own end tag.
HIDDEN = {"script", "style", "title", "textarea", "template", "noscript", "iframe", "select", "svg", "math"}
HIDDEN_END = {name: re.compile(rf"</{name}[\s/>]", re.I) for name in HIDDEN}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
BOILERPLATE_ELEMENTS = {"nav", "header", "footer", "aside", "form", "button", "menu", "dialog"}
CONTENT_ELEMENTS = {"article", "main"}
# Attributes of these say what the page has besides its text, such as "has-sidebar", not what they are.
WHOLE_ELEMENTS = CONTENT_ELEMENTS | {"html", "body"}
ATTRIBUTE = re.compile(r"""(?:^|[\s/"'])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
BOILERPLATE_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
    "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "header", "menu", "nav", "navbar", "navigation",
    "newsletter", "notice", "popup", "promo", "related", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe"}
# Words that say no more about what an element holds. Within an article, a name marks boilerplate only if it has no
# other words than these and those above: "share-buttons" does, "share-price" doesn't.
NEUTRAL_WORDS = {
    "area", "bar", "block", "bottom", "box", "button", "buttons", "container", "content", "icons", "inline", "inner", "item", "items",
    "left", "link", "links", "list", "media", "page", "post", "posts", "right", "section", "site", "slot", "top", "unit", "widget",
    "wrap", "wrapper"}

# Costs in thousandths, so that the flow is exact.
INSIDE_BOILERPLATE, INSIDE_CONTENT, LINKED, LONG, SHORT = 6_000, 3_000, 2_500, 1_500, 500
FOLLOWS, SAME_ELEMENT = 400, 400
LONG_WORDS = 12


@dataclass
class Block:
    parent: int
    boilerplate: bool
    content: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


class Element(NamedTuple):
    name: str
    holder: int  # number of the nearest element that isn't inline, this one included
    boilerplate: bool
    content: bool


def is_boilerplate(name: str, attributes: str, content: bool) -> bool:
    """Whether an element, inside content or not, holds something else than the page's text by its name and attributes."""
    if name in BOILERPLATE_ELEMENTS and not (name == "header" and content):
        return True
    if name in WHOLE_ELEMENTS or "=" not in attributes:
        return False
    names = [set(re.findall(r"[a-z]+", n)) for value in ATTRIBUTE.findall(attributes) for n in value.lower().split()]
    return any(not words.isdisjoint(BOILERPLATE_WORDS) and (not content or words <= BOILERPLATE_WORDS | NEUTRAL_WORDS)
               for words in names)


def blocks_of(html: str) -> list[Block]:
    """The page's blocks of text in order; elements that are never closed are put up with."""
    stack = [Element("", 0, False, False)]
    open_names: Counter[str] = Counter()
    blocks: list[Block] = []
    block: Block | None = None
    elements = at = paragraph = 0

    def say(text: str) -> None:
        nonlocal block
        if not text:
            return
        if block is None:
            if text.isspace():
                return
            block = Block(stack[-1].holder, stack[-1].boilerplate, stack[-1].content)
            blocks.append(block)
        text = unescape(text) if "&" in text else text
        block.parts.append(text)
        if open_names["a"]:
            block.linked += len(text)

    def close(depth: int) -> None:
        nonlocal paragraph
        open_names.subtract(e.name for e in stack[depth:])
        del stack[depth:]
        if paragraph >= depth:
            paragraph = 0

    while match := MARKUP.search(html, at):
        say(html[at:match.start()])
        at, name = match.end(), (match["name"] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            block = None
        if match["end"]:
            if open_names[name] > 0:
                depth = len(stack) - 1
                while stack[depth].name != name:
                    depth -= 1
                close(depth)
            continue
        if name in HIDDEN:
            end = HIDDEN_END[name].search(html, at)
            at = end.start() if end else len(html)
            continue
        if name in VOID:
            continue
        if paragraph and name not in INLINE:
            close(paragraph)
        elements += 1
        around = stack[-1]
        if name == "p":
            paragraph = len(stack)
        open_names[name] += 1
        stack.append(Element(
            name, around.holder if name in INLINE else elements,
            around.boilerplate or is_boilerplate(name, match["rest"], around.content), around.content or name in CONTENT_ELEMENTS))
    say(html[at:])
    return [b for b in blocks if b.text]


def costs(block: Block) -> tuple[int, int]:
    """What it costs to call a block boilerplate, and to call it content."""
    text = block.text
    is_long = text.count(" ") + 1 >= LONG_WORDS
    linked = min(1.0, block.linked / max(1, len(text)))
    return (INSIDE_CONTENT * block.content + (LONG if is_long else 0),
            INSIDE_BOILERPLATE * block.boilerplate + round(LINKED * linked) + (0 if is_long else SHORT))


def minimum_cut(source: list[int], sink: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes stay on the source's side of a minimum cut.

    ``source`` and ``sink`` are capacities from and to the terminals, ``edges`` are
    (node, node, capacity) in both directions. Flow is pushed along shortest paths
    from nodes with source capacity left to nodes with sink capacity left.
    """
    n = len(source)
    through = [min(a, b) for a, b in zip(source, sink)]
    source, sink = [a - t for a, t in zip(source, through)], [b - t for b, t in zip(sink, through)]
    near: list[dict[int, int]] = [{} for _ in range(n)]
    for a, b, capacity in edges:
        near[a][b] = near[a].get(b, 0) + capacity
        near[b][a] = near[b].get(a, 0) + capacity
    while True:
        before = {i: -1 for i in range(n) if source[i]}
        queue, pushed = deque(before), False
        while queue:
            node = queue.popleft()
            if sink[node]:
                path, at = [], node
                while before[at] >= 0:
                    path.append((before[at], at))
                    at = before[at]
                flow = min([source[at], sink[node], *(near[a][b] for a, b in path)])
                # Paths of one search may share edges that are full by now.
                if flow:
                    source[at] -= flow
                    sink[node] -= flow
                    for a, b in path:
                        near[a][b] -= flow
                        near[b][a] += flow
                    pushed = True
                continue
            for other, capacity in near[node].items():
                if capacity and other not in before:
                    before[other] = node
                    queue.append(other)
        if not pushed:
            return [i in before for i in range(n)]


def main_text(html: str | None) -> str:
    """Text of the blocks labelled as content, in page order, joined by spaces."""
    blocks = blocks_of(html or "")
    edges, last_in = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, FOLLOWS))
        if block.parent in last_in:
            edges.append((last_in[block.parent], i, SAME_ELEMENT))
        last_in[block.parent] = i
    prices = [costs(b) for b in blocks]
    kept = minimum_cut([a for a, _ in prices], [b for _, b in prices], edges)
    return " ".join(b.text for b, keep in zip(blocks, kept) if keep)


def extract_text(html: Column) -> Column:
    """Main text of each page; empty for null and empty pages and for those without content."""

    @pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)

    return texts(html)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return (table(spark, root, "pages").select("page_id", "url", extract_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
