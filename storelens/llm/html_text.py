"""Main text of web pages by minimum-cut labelling.

A page is cut into blocks of text. Each block has a cost of being called
content and a cost of being called boilerplate, from its surroundings, links
and length. Neighbours on the page, and neighbours within one container, pay
when their labels differ. The labelling of least total cost is a minimum cut
between a content and a boilerplate terminal, found by maximum flow.

Pages are independent rows: no shuffle, and memory for one page at a time.

Defined results: a null, empty or text-free page has an empty text; repeated
pages get equal results; an empty table stays empty; broken markup never fails,
missing end tags are closed by the end of their container.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content is no text of the page.
UNSEEN = "script|style|noscript|template|svg|iframe|object|select|textarea|title|math|canvas"
# At most 500 parts of attributes, so that tags without an end cost little each.
ATTRIBUTES = r"(?:[^<>\"']++|\"[^\"]*+\"|'[^']*+'){0,500}+"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:{UNSEEN})\b{ATTRIBUTES}>.*?(?:</(?:{UNSEEN})\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attributes>{ATTRIBUTES})>|<[!?/][^<>]*+>|(?P<text>[^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Blocks that end where the next block of any kind begins.
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 dt dd".split())
BOILERPLATE = frozenset("nav footer aside menu dialog button head fieldset".split())
CONTENT = frozenset("article main".split())
# Words in names of classes and ids. The first kind marks what a part is, the
# second may also name a page-wide frame by one of its parts.
PART = re.compile(
    r"(?:^|[_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|gdpr|notice|alert|popup|breadcrumbs?|comments?|replies|reply|respond|disqus"
    r"|share|sharing|social|related|recommended|newsletter|subscribe|signup|login|pagination|pager|copyright|legal|disclaimer|skip)(?=$|[_-])",
    re.IGNORECASE,
)
FRAME = re.compile(r"(?:^|[_-])(?:banner|modal|overlay|nav|navbar|navigation|menu|footer|sidebar|widget|search|toolbar)(?=$|[_-])", re.IGNORECASE)
HEADER = re.compile(r"(?:^|[_-])(?:header|masthead)(?=$|[_-])", re.IGNORECASE)
# Names that say whether an element has such a part, not that it is one.
ABOUT = re.compile(r"(?:no|not|with|without|has|hide|show|is)[_-].*|.*[_-](?:open|opened|closed|enabled|disabled|allowed|active|visible|fixed|left|right)", re.IGNORECASE)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.IGNORECASE)

# What surrounds a block: the article, nothing known, a frame that is named like
# boilerplate, an article in such a frame, or boilerplate.
ARTICLE, PLAIN, FRAMED, FRAMED_ARTICLE, LEFT_OUT = "article", "plain", "framed", "framed article", "left out"

# Costs of cutting between two blocks.
NEXT, SAME_CONTAINER = 1.0, 1.0


@dataclass
class Block:
    text: str
    linked: int
    container: int
    surroundings: str


def inside(outer: str, tag: str, attributes: str) -> str:
    """What surrounds the blocks of an element that stands in `outer`."""
    if outer == LEFT_OUT or tag in ("html", "body"):
        return outer
    names = [n for found in NAMES.findall(attributes) for n in "".join(found).split() if not ABOUT.fullmatch(n)] if attributes else []
    if tag in BOILERPLATE or HIDDEN.search(attributes) or any(map(PART.search, names)):
        return LEFT_OUT
    article = outer in (ARTICLE, FRAMED_ARTICLE)
    if tag == "form" or any(map(FRAME.search, names)):
        return LEFT_OUT if article else FRAMED
    if tag == "header" or any(map(HEADER.search, names)):
        return outer if article else FRAMED  # The heading of an article is part of it.
    if tag in CONTENT:
        return {PLAIN: ARTICLE, FRAMED: FRAMED_ARTICLE}.get(outer, outer)
    return outer


def blocks_of(html: str) -> list[Block]:
    """The text blocks of a page in page order."""
    # Open elements as (tag, number, surroundings), and how many have each tag.
    open_tags, count, blocks = [("", 0, PLAIN)], 0, []
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked = links = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            holder = open_tags[-1] if open_tags[-1][0] not in LEAVES else open_tags[-2]
            blocks.append(Block(text, linked, holder[1], open_tags[-1][2]))
        parts.clear()
        linked = 0

    for token in TOKEN.finditer(html):
        text, tag = token["text"], (token["tag"] or "").lower()
        if text:
            parts.append(text)
            linked += len(text.strip()) if links else 0
        elif tag == "br":
            parts.append(" ")
        elif tag == "a":
            links = 0 if token["end"] else 1
        elif tag and tag not in INLINE:
            close()
            if token["end"]:
                while opened[tag]:
                    last = open_tags.pop()[0]
                    opened[last] -= 1
                    if last == tag:
                        break
                continue
            if open_tags[-1][0] in LEAVES:
                opened[open_tags.pop()[0]] -= 1
            if tag in VOID:
                continue
            count += 1
            opened[tag] += 1
            open_tags.append((tag, count, inside(open_tags[-1][2], tag, token["attributes"])))
    close()
    return blocks


def costs(block: Block, content: frozenset[str], boilerplate: frozenset[str]) -> tuple[float, float]:
    """What calling a block boilerplate and calling it content costs, with the
    surroundings that speak for each."""
    if block.surroundings in content:
        return 8.0, 0.0
    if block.surroundings in boilerplate:
        return 0.0, 8.0
    words = len(block.text.split())
    links = min(1.0, block.linked / max(1, len(block.text)))
    return min(3.0, words / 10) * (1 - links), 1.0 + 3.0 * links


def minimum_cut(terminals: list[tuple[float, float]], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes lie on the source side of a minimum cut. `terminals` holds
    the capacities from the source and to the sink, `edges` those of both
    directions between nodes."""
    surplus = [a - b for a, b in terminals]
    side: dict[int, bool] = {}
    near = defaultdict(dict)
    for (a, b), capacity in edges.items():
        near[a][b] = near[b][a] = capacity
    # A node whose surplus outweighs all its edges lies on that side in a
    # minimum cut; its edges then count for its neighbours.
    queue = deque(range(len(surplus)))
    while queue:
        x = queue.popleft()
        if x in side or abs(surplus[x]) < sum(near[x].values()) or not surplus[x]:
            continue
        side[x] = surplus[x] > 0
        for y, capacity in near.pop(x, {}).items():
            del near[y][x]
            surplus[y] += capacity if side[x] else -capacity
            queue.append(y)
    # Push what each node has too much to the nearest nodes that lack it. Where
    # nothing more can leave, all that was reached is on the source's side.
    for x in range(len(surplus)):
        while x not in side and surplus[x] > 1e-9:
            came, queue, end = {x: x}, deque([x]), None
            while queue and end is None:
                y = queue.popleft()
                for z, capacity in near[y].items():
                    if capacity > 1e-9 and z not in came and z not in side:
                        came[z] = y
                        queue.append(z)
                        if surplus[z] < -1e-9:
                            end = z
                            break
            if end is None:
                side |= dict.fromkeys(came, True)
                break
            path, z = [], end
            while z != x:
                path.append((came[z], z))
                z = came[z]
            flow = min(surplus[x], -surplus[end], *(near[y][z] for y, z in path))
            surplus[x], surplus[end] = surplus[x] - flow, surplus[end] + flow
            for y, z in path:
                near[y][z] -= flow
                near[z][y] += flow
    return [side.get(x, False) for x in range(len(surplus))]


def main_text(html: str | None) -> str:
    """The blocks labelled content, joined by empty lines."""
    blocks = blocks_of(html or "")
    edges: dict[tuple[int, int], float] = defaultdict(float)
    last: dict[int, int] = {}
    size: Counter[str] = Counter()
    for i, block in enumerate(blocks):
        size[block.surroundings] += len(block.text) - block.linked
        if i and block.container == blocks[i - 1].container:
            edges[i - 1, i] += NEXT
        if block.container in last:
            edges[last[block.container], i] += SAME_CONTAINER
        last[block.container] = i
    # An article in a frame is the page's own if most of the text is in it.
    own = size[FRAMED_ARTICLE] > size[ARTICLE] + size[PLAIN]
    content = frozenset({ARTICLE, FRAMED_ARTICLE} if own else {ARTICLE})
    for boilerplate in ({LEFT_OUT, FRAMED, FRAMED_ARTICLE}, {LEFT_OUT}):
        labels = minimum_cut([costs(b, content, frozenset(boilerplate) - content) for b in blocks], edges)
        # A frame that holds all there is says nothing against it.
        if any(labels):
            break
    return "\n\n".join(b.text for b, keep in zip(blocks, labels, strict=True) if keep)


def _extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield frame.assign(html=[main_text(h) for h in frame["html"]])


def extract_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """`page_id`, `url`, main `text` and its length `n_chars` of every page."""
    rows = pages.select(F.col(f"`{page_id}`").alias("page_id"), F.col(f"`{url}`").alias("url"), F.col(f"`{html}`").alias("html"))
    out = rows.mapInPandas(_extract, rows.schema).withColumnRenamed("html", "text")
    return out.withColumn("n_chars", F.length("text").cast("long"))
