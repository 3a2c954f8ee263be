"""Main text of web pages by a minimum cut.

A page becomes a row of text blocks. Each block is tied to "content" and to "boilerplate" by how much its
tags, class names, links and length speak for either; neighbours and blocks of one element are tied to each
other. The cheapest cut between the two ends labels all blocks at once, so a short line amid an article
stays with it and a wordy line amid a menu goes with the menu.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from studytally.llm.arrow import arrow_type, text_blocks

#: Elements that never hold visible prose.
SILENT = frozenset("script style head title noscript template svg math iframe object canvas audio video select textarea button datalist".split())
#: Elements that a head can hold; any other one ends it, also where its end tag is left out.
HEAD = frozenset("head title base link meta style script noscript template".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within a line of text; they neither end a block nor stand for a place on the page.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var".split())
#: Elements that a new one of the same kind ends.
SINGLE = frozenset("p li dt dd tr td th option".split())
#: Elements and words of class names and ids that mark page furniture; a header inside an article is its own.
FURNITURE_TAGS = frozenset("nav footer aside form header menu dialog".split())
FURNITURE = frozenset(
    "ad ads advert adverts advertisement adsense banner sponsor sponsored promo promotion nav navbar navigation menu submenu sidebar "
    "footer header masthead topbar toolbar breadcrumb breadcrumbs pagination pager cookie cookies consent gdpr notice notices alert "
    "popup modal overlay newsletter subscribe subscription signup login share sharing social related recommended recommendations "
    "widget comment comments commentlist disqus discussion reply replies respond reviews copyright legal disclaimer search skip".split()
)
PROSE_TAGS = frozenset(("article", "main"))
PROSE = frozenset("article content post entry story text body main prose".split())
#: Words of class names that tell what an element has (``has-sidebar``), and what a post is about (``category-reviews``).
STATES = frozenset("has with without open closed".split())
TOPICS = frozenset("category tag topic".split())
COMMENTS = frozenset("comment comments commentlist disqus discussion reply replies respond".split())
#: What an element can hold: an article, and the title or whole of the main text.
ARTICLE, TITLE = 1, 2
#: How much an element speaks for furniture: not at all, by a word that may mean the page around an article, by being a comment, for certain.
NONE, WORD, COMMENT, CERTAIN = range(4)
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements whose text is short and ends without a stop also in an article.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
UNSTOPPED = HEADINGS | frozenset("li dt dd td th caption figcaption".split())
#: Ties of neighbouring blocks with and without the same closest element around them, and of a block to the elements
#: around it that hold others too, from the closest on. All ties of a block are less than what a long paragraph weighs.
NEAR, NEXT, AROUND = 0.4, 0.1, (0.7, 0.3, 0.1)


@dataclass
class Element:
    """An element; ``lean`` is above 0 if it and those around it speak for content, below for furniture.

    ``around`` is the number of the element that holds it, ``plain`` counts characters outside links.
    """

    tag: str
    number: int
    around: int = 0
    silent: bool = False
    prose: bool = False
    furniture: int = NONE
    content: bool = False
    holds: int = 0
    plain: int = 0
    lean: float = 0.0


@dataclass
class Block:
    parent: int
    tag: str = ""
    lean: float = 0.0
    parts: list[str] = field(default_factory=list)
    linked: int = 0


def name_words(tag: str, names: dict[str, str | None]) -> set[str]:
    """The words of an element's class, id and role that say what it is."""
    tokens = " ".join(names[key] for key in ("class", "id", "role") if names.get(key)).split()
    other = STATES | TOPICS if tag in PROSE_TAGS or not PROSE.isdisjoint(tokens) else STATES
    words = [{w.lower() for w in NAME.findall(token)} for token in tokens]
    return {w for found in words if other.isdisjoint(found) for w in found}


class PageReader(HTMLParser):
    """Collects the text blocks of a page; unclosed and misplaced tags are put up with."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("", 0)]
        self.elements = self.open[:]
        self.blocks: list[Block] = []
        self.fresh = True
        self.links = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "head" and tag not in HEAD:
            self.open.pop()
        if tag == "a":
            self.links = 1
        if tag == "hr":
            self.fresh = True
        if tag == "br" and self.blocks and not self.fresh:
            self.blocks[-1].parts.append(" ")
        names = dict(attrs) if attrs else {}
        hidden = "hidden" in names or "display:none" in (names.get("style") or "").replace(" ", "")
        if tag in VOID or (tag in INLINE and not hidden):
            return
        if tag in SINGLE and self.open[-1].tag == tag:
            self.open.pop()
        around = self.open[-1]
        words = name_words(tag, names) if names else set()
        new = Element(tag, len(self.elements), around.number, around.silent or hidden or tag in SILENT, around.prose or tag in PROSE_TAGS)
        own_header = new.prose and (tag == "header" or "header" in words)
        if tag not in ("html", "body"):
            new.content = tag in PROSE_TAGS or not words.isdisjoint(PROSE)
            if not own_header and (tag in FURNITURE_TAGS or words & FURNITURE):
                certain = tag in FURNITURE_TAGS and tag != "form"
                new.furniture = CERTAIN if certain else COMMENT if words & COMMENTS and "post" not in words else WORD
        self.elements.append(new)
        self.open.append(new)
        if names.get("role") == "main" or names.get("id") in ("content", "main"):
            self._tell("main")
        elif tag in PROSE_TAGS or tag in ("h1", "h2"):
            self._tell(tag)
        self.fresh = True

    def _tell(self, tag: str) -> None:
        """Note in the open elements that they hold an article or the title of one; an h2 counts from its article on."""
        holds = ARTICLE | TITLE * (tag == "main") if tag in PROSE_TAGS else TITLE
        inside = tag != "h2"
        for element in reversed(self.open):
            inside = inside or element.tag in PROSE_TAGS
            if inside:
                element.holds |= holds

    def weigh(self) -> None:
        """Set the lean of all elements and blocks, once the whole page is known.

        Navigation, comments and the like are furniture with all they hold. A form, or a furniture word in a
        name, can also belong to the frame around the main text. It says nothing if most of the page's
        text lies in it, and little if an article does.
        """
        elements = self.elements
        for block in self.blocks:
            elements[block.parent].plain += sum(map(len, block.parts)) - block.linked
        for e in elements[1:]:
            if e.furniture == COMMENT:
                e.furniture = WORD if e.holds & TITLE else CERTAIN
            if elements[e.around].furniture == CERTAIN:
                e.furniture = CERTAIN
        for e in reversed(elements[1:]):
            if e.furniture != CERTAIN:
                elements[e.around].plain += e.plain
        for e in elements[1:]:
            e.lean = elements[e.around].lean
            frame = e.furniture == WORD and (e.holds or e.tag == "form") and 2 * e.plain >= elements[0].plain
            if e.furniture == CERTAIN or (e.furniture == WORD and not frame and not e.holds & ARTICLE):
                e.lean = -6.0
            elif e.furniture == WORD and not frame:
                e.lean = min(e.lean, -1.0)
            elif e.lean >= 0 and e.content:
                e.lean = 4.0
        for block in self.blocks:
            block.lean = elements[block.parent].lean

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == tag:
                del self.open[k:]
                self.fresh = True
                break

    def handle_data(self, data: str) -> None:
        place = self.open[-1]
        if place.silent:
            return
        if self.fresh:
            if data.isspace():
                return
            self.blocks.append(Block(place.number, place.tag))
            self.fresh = False
        self.blocks[-1].parts.append(data)
        self.blocks[-1].linked += self.links * len(data)


def mostly_linked(text: str, block: Block) -> bool:
    return 2 * block.linked > len(text)


def evidence(text: str, block: Block) -> float:
    """Above 0 if the block looks like content: its place, its length, its sentences, few links.

    Articles hold lists of links too, and headings that link to their own page, so links say less there.
    """
    stop = 0.5 if text[-1:] in ".!?…:;\"" else 0.0 if block.tag in UNSTOPPED else -0.5
    links = 0.0
    if mostly_linked(text, block):
        links = 2.0 if block.lean > 0 else 0.5 if block.tag in HEADINGS else 4.0
    return block.lean + min(len(text) / 100, 2.0) + stop - links - 0.5


def elements_around(found: list[tuple[str, Block]], elements: list[Element]) -> Iterator[list[int]]:
    """For each block the closest elements around it that hold others too, as far as their lean is that of the block."""
    held = [0] * len(elements)
    for _, block in found:
        held[block.parent] += 1
    for e in reversed(elements[1:]):
        held[e.around] += held[e.number]
    for _, block in found:
        at, before, around = elements[block.parent], 1, []
        while at.lean == block.lean and len(around) < len(AROUND):
            if held[at.number] > before:
                around.append(at.number)
                before = held[at.number]
            if not at.number:
                break
            at = elements[at.around]
        yield around


def minimum_cut(gain: list[float], ties: dict[tuple[int, int], float]) -> list[bool]:
    """True for the nodes on the source's side of the cheapest cut.

    A node with ``gain`` above 0 is tied to the source by that much, others to the sink; ``ties``
    join two nodes. Nodes that outweigh all their ties are settled first and pass them on to their
    neighbours; between the others, flow is sent along shortest paths until none is left.
    """
    room: list[dict[int, float]] = [{} for _ in gain]
    for (a, b), size in ties.items():
        room[a][b] = room[a].get(b, 0) + size
        room[b][a] = room[b].get(a, 0) + size
    left, bound = list(gain), [sum(ties_of.values()) for ties_of in room]
    settled: dict[int, bool] = {}
    waiting = list(range(len(gain)))
    while waiting:
        at = waiting.pop()
        if at in settled or abs(left[at]) <= bound[at] + 1e-9:
            continue
        settled[at] = left[at] > 0
        for to, size in room[at].items():
            left[to] += size if settled[at] else -size
            bound[to] -= size
            del room[to][at]
            waiting.append(to)
        room[at], left[at] = {}, 0.0
    while True:
        came = {k: k for k, g in enumerate(left) if g > 1e-9}
        queue, end = deque(came), None
        while queue and end is None:
            at = queue.popleft()
            for to, size in room[at].items():
                if size > 1e-9 and to not in came:
                    came[to] = at
                    if left[to] < -1e-9:
                        end = to
                        break
                    queue.append(to)
        if end is None:
            return [settled.get(k, k in came) for k in range(len(gain))]
        path = [end]
        while came[path[-1]] != path[-1]:
            path.append(came[path[-1]])
        flow = min(left[path[-1]], -left[end], *(room[b][a] for a, b in zip(path, path[1:], strict=False)))
        left[path[-1]] -= flow
        left[end] += flow
        for a, b in zip(path, path[1:], strict=False):
            room[b][a] -= flow
            room[a][b] += flow


def main_text(html: str) -> str:
    """The content blocks of a page in order, one a line; empty if there are none."""
    reader = PageReader()
    reader.feed(html)
    reader.close()
    reader.weigh()
    found = [(text, block) for block in reader.blocks if (text := " ".join("".join(block.parts).split()))]
    gain = [evidence(text, block) for text, block in found]
    if not any(g > 0 for g in gain):
        return ""
    # An element is a node of its own that ties its blocks together.
    ties: dict[tuple[int, int], float] = {}
    nodes: dict[int, int] = {}
    last: list[int] = []
    for k, ((text, block), around) in enumerate(zip(found, elements_around(found, reader.elements), strict=True)):
        if k:
            ties[k - 1, k] = NEAR if around[:1] == last[:1] else NEXT
        last = around
        # Menus do not speak for what is around them.
        if mostly_linked(text, block):
            around = around[: block.tag in HEADINGS]
        for element, size in zip(around, AROUND, strict=False):
            ties[k, nodes.setdefault(element, len(found) + len(nodes))] = size
    gain += [0.0] * len(nodes)
    content = minimum_cut(gain, ties)
    return "\n".join(text for (text, _), keep in zip(found, content, strict=False) if keep)


def extract(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``page_id``, ``url`` and ``text`` per input row; null and empty pages have an empty text."""
    key = F.struct(F.col(page_id).alias("page_id"), F.col(url).alias("url")).alias("key")
    kinds = pages.select(key).schema[0].dataType
    arrow = arrow_type(kinds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_blocks(batches):
            yield pa.RecordBatch.from_arrays([pa.array(keys, arrow), pa.array(map(main_text, texts), pa.string())], ["key", "text"])

    schema = T.StructType([T.StructField("key", kinds), T.StructField("text", T.StringType())])
    return pages.select(key, html).mapInArrow(run, schema).select("key.page_id", "key.url", "text")
