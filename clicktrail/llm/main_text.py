"""Main text of web pages: a minimum cut separates content from boilerplate.

A page is cut into blocks of text, and neighbouring blocks of one container and kind form a
region.  A small classifier gives each region a cost for calling it content and one for
calling it boilerplate; these are the capacities of its edges to the two terminals.  Regions
that are next to each other, or share an ancestor closely, are tied by smoothness edges.  The
maximum flow through this graph gives the labelling of least total cost.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame

from clicktrail.llm.rows import map_texts

#: Comments, declarations, elements whose content is not text, and single tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(script|style|title|textarea|noscript|template|svg|iframe|select|object)\b[^>]*"
    r"(?:/>|(?:>.*?(?:</\1\s*>|\Z))|\Z)"
    r"|<(/?)([a-zA-Z][^\s/<>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|=|[^<>=]+)*+)(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
#: Elements inside a block of text.
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i img input ins kbd label mark meter q s samp "
    "small span strong sub sup time tt u var wbr".split()
)
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that end an open paragraph or item of the same name.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
#: Elements that hold one block rather than a group of blocks.
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre figcaption td th".split())

#: Elements between two blocks after which they count as unrelated.
FAR = 200

BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog button".split())
#: Whole class names, ids and roles of boilerplate, and what longer ones such as ``site-footer`` end in.
BOILERPLATE_NAMES = re.compile(
    r"(?:ads?|advert\w*)(?:[-_]\S*)?|(?:\S+[-_])?(?:banner|breadcrumbs?|comments?|footer|header|menu|nav"
    r"|navbar|navigation|newsletter|pagination|popup|sidebar|toolbar|widget)"
    r"|consent|cookies?|disclaimer|login|masthead|modal|notice|promo\w*|related|respond|share|sharing|social"
    r"|sponsor\w*|subscribe"
)
CONTENT_NAMES = re.compile(r"(?<![a-z])(article|body|content|entry|main|post|story|text)(?![a-z])")
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)


class Holder(NamedTuple):
    """An element that holds a group of blocks, and those around it."""

    number: int
    depth: int
    around: Holder | None


@dataclass
class Region:
    """Neighbouring blocks of one container with equal evidence, either mostly links or mostly text."""

    holder: Holder
    evidence: float
    links: bool
    blocks: list[str] = field(default_factory=list)
    characters: int = 0


def evidence_of(tag: str, attributes: str, in_article: bool) -> float:
    """What an element says of the blocks inside it: above 0 for content."""
    if tag in BOILERPLATE_TAGS or tag == "header" and not in_article:
        return -6.0
    names = " ".join(NAMES.findall(attributes)).lower() if attributes else ""
    if any(map(BOILERPLATE_NAMES.fullmatch, names.replace('"', " ").replace("'", " ").split())):
        return -6.0
    if tag in ("article", "main"):
        return 4.0
    return 1.5 if names and CONTENT_NAMES.search(names) else 0.0


def regions_of(page: str) -> list[Region]:
    """The page's regions of text in page order."""
    regions: list[Region] = []
    # Open elements: name, holder, evidence gathered so far, whether inside an article.
    stack: list[tuple[str, Holder, float, bool]] = [("", Holder(0, 0, None), 0.0, False)]
    opened: Counter[str] = Counter()
    pieces: list[str] = []
    linked = written = count = 0
    link_depth = 0

    def flush() -> None:
        nonlocal linked, written
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            _, holder, evidence, _ = stack[-1]
            key = (holder.number, evidence, 2 * linked > written)
            if not regions or (regions[-1].holder.number, regions[-1].evidence, regions[-1].links) != key:
                regions.append(Region(holder, *key[1:]))
            regions[-1].blocks.append(text)
            regions[-1].characters += len(text)
        pieces.clear()
        linked = written = 0

    def take(text: str) -> None:
        nonlocal linked, written
        pieces.append(text)
        written += len(text)
        linked += len(text) if link_depth else 0

    place = 0
    for match in MARKUP.finditer(page):
        if match.start() > place:
            take(page[place:match.start()])
        place = match.end()
        closing, tag = match[2], (match[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            pieces.append(" ")
        elif tag == "a":
            link_depth = 0 if closing else 1
        elif tag in INLINE:
            continue
        elif closing:
            flush()
            link_depth = 0
            while opened[tag]:
                name = stack.pop()[0]
                opened[name] -= 1
                if name == tag:
                    break
        else:
            flush()
            link_depth = 0
            if tag in SELF_CLOSING and stack[-1][0] == tag:
                stack.pop()
                opened[tag] -= 1
            if tag not in VOID:
                count += 1
                _, holder, evidence, in_article = stack[-1]
                own = evidence_of(tag, match[4], in_article)
                if tag not in LEAVES:
                    holder = Holder(count, holder.depth + 1, holder)
                # Boilerplate in the middle of an article is boilerplate all the same.
                evidence = own + (min(evidence, 0.0) if own < 0 else evidence)
                stack.append((tag, holder, evidence, in_article or tag in ("article", "main")))
                opened[tag] += 1
    take(page[place:])
    flush()
    return regions


def preference(region: Region) -> float:
    """How much cheaper it is to call a region content than boilerplate."""
    text = min(region.characters / len(region.blocks) / 80, 2.0) - 0.5
    return region.evidence + (-2.0 if region.links else text)


def tie(a: Region, b: Region) -> float:
    """Cost of giving two regions different labels: more if they share a close ancestor.

    Beyond ``FAR`` steps between them it is too small to matter.
    """
    x, y, steps = a.holder, b.holder, 0
    while x.number != y.number:
        if steps == FAR:
            return 0.0
        if x.depth >= y.depth:
            x = x.around
        else:
            y = y.around
        steps += 1
    return 1.5 / (1 + steps)


def content_side(preferences: list[float], ties: list[tuple[int, int, float]]) -> set[int]:
    """Nodes on the content side of the minimum cut.

    A positive preference is the capacity from the content terminal, a negative one that to
    the boilerplate terminal.  Flow is sent level by level until no path is left.
    """
    room: list[dict[int, float]] = [{} for _ in preferences]
    for a, b, cost in ties:
        room[a][b] = room[a].get(b, 0.0) + cost
        room[b][a] = room[b].get(a, 0.0) + cost
    supply = [max(p, 0.0) for p in preferences]
    demand = [max(-p, 0.0) for p in preferences]
    tiny = 1e-9
    while True:
        level = {node: 0 for node, left in enumerate(supply) if left > tiny}
        queue = deque(level)
        while queue:
            node = queue.popleft()
            for other, left in room[node].items():
                if left > tiny and other not in level:
                    level[other] = level[node] + 1
                    queue.append(other)
        if not any(demand[node] > tiny for node in level):
            return set(level)
        untried = {node: list(room[node]) for node in level}
        for source in [node for node in level if supply[node] > tiny]:
            path = [source]
            while path and supply[source] > tiny:
                node = path[-1]
                if demand[node] > tiny:
                    steps = list(zip(path, path[1:], strict=False))
                    sent = min([supply[source], demand[node], *(room[a][b] for a, b in steps)])
                    supply[source] -= sent
                    demand[node] -= sent
                    for a, b in steps:
                        room[a][b] -= sent
                        room[b][a] += sent
                    path = [source]
                    continue
                while untried[node]:
                    other = untried[node][-1]
                    if room[node][other] > tiny and level.get(other) == level[node] + 1:
                        path.append(other)
                        break
                    untried[node].pop()
                else:
                    path.pop()
                    if path:
                        untried[path[-1]].pop()


def main_text(page: str) -> str:
    """The content blocks of a page, in page order, with an empty line between them."""
    regions = regions_of(page)
    ties = [(i, i + 1, tie(regions[i], regions[i + 1])) for i in range(len(regions) - 1)]
    nearest: dict[int, int] = {}
    for i, region in enumerate(regions):  # the last region before it in the same container
        holder = region.holder.number
        if nearest.get(holder, i - 1) != i - 1:
            ties.append((nearest[holder], i, tie(regions[nearest[holder]], region)))
        nearest[holder] = i
    content = content_side([preference(region) for region in regions], ties)
    if not content:
        # A page of nothing but short text is its own content.
        content = {i for i, region in enumerate(regions) if region.evidence >= 0 and not region.links
                   and any(map(str.isalnum, "".join(region.blocks)))}
    return "\n\n".join(block for i in sorted(content) for block in regions[i].blocks)


def extract_main_text(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
) -> DataFrame:
    """Per page: ``page_id, url, text, n_chars``.

    A missing or empty page, or one without content, has an empty text.  Markup may be broken
    or cut off.  Repeated pages and missing ids stay.
    """
    return map_texts(
        pages, {"page_id": id_column, "url": url_column}, html_column, "text string, n_chars long",
        lambda page: (text := main_text(page), len(text)),
    )
