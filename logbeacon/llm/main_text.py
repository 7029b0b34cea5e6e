"""Main text of web pages by minimum-cut labelling.

A page is read as a row of text blocks.  A classifier adds up the evidence for
each block: the elements around it, their class names, the share of its text in
links, its length and punctuation.  That score is the capacity between the
block and one of two terminals, content or boilerplate.  Edges between
neighbouring blocks, and between blocks of one container, make it costly to
label them apart.  The minimum cut, found as a maximum flow, is the labelling of
least total cost.

A block whose own score outweighs all its edges keeps its label in every
minimum cut, so it is settled first; the flow runs on what is left.

Defined results: a null or empty page, and one without content, has the empty
text; an unclosed comment or script runs to the end of the page, an unclosed
button to the next block-level tag; repeated rows are treated alike; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logbeacon.llm.frames import free_name, table, with_struct

# Reading a page ---------------------------------------------------------------

#: Elements whose text is never shown as text of the page.
_HIDDEN = "script|style|noscript|template|title|textarea|iframe|svg|annotation-xml|annotation"
_CONTROLS = "select|button|object"
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_UNSHOWN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)

_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr br "
    "math semantics mrow mi mn mo ms mtext mspace msup msub msubsup mfrac msqrt mroot mover munder munderover mmultiscripts "
    "mprescripts mtable mtr mtd mstyle mpadded mphantom menclose mfenced merror maction".split()
)
_CONTAINERS = frozenset(
    "address article aside blockquote body center details dialog div dl fieldset figure footer form header main menu nav ol "
    "section table tbody td th tr ul".split()
)
#: A control left open ends at the next control of its kind or block-level tag.
_BLOCK_TAG = rf"</?(?:p|pre|hr|h[1-6]|{'|'.join(sorted(_CONTAINERS))})(?![a-z0-9:-])"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_HIDDEN})\b[^<>]*(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|<({_CONTROLS})\b[^<>]*(?<!/)>(?:(?:(?!<\2\b).)*?</\2\s*>|.*?(?=<\2\b|{_BLOCK_TAG}|\Z))"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']++|\"[^\"<]*+\"|'[^'<]*+'|[\"'])*+)>|<[!?][^<>]*>",
    re.I | re.S,
)
_ENDS_PAGE_PART = frozenset("nav footer aside menu dialog".split())

#: Words of class names and ids that mark what is not the article.
_OUTER_WORDS = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|comments?|disqus|replies|respond|"
    r"footer|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|copyright)(?![a-z])"
)
#: Words that mark navigation and side blocks, unless the element holds the page's prose.
_SIDE_WORDS = re.compile(
    r"(?<![a-z])(?:sidebar|nav|navbar|navigation|menu|breadcrumbs?|share|sharing|social|related|"
    r"recommend\w*|login|signup|search|widget|pagination|pager)(?![a-z])"
)
_HEAD_WORDS = re.compile(r"(?<![a-z])(?:header|masthead|banner|top-?bar|complementary|contentinfo)(?![a-z])")
_INNER_WORDS = re.compile(r"(?<![a-z])(?:article|post|entry|story|content|main)(?![a-z])")

#: Nothing inside an element of evidence ``_APART`` is content; ``_OUTER`` ends at the page's article.
_APART, _OUTER, _HEAD, _INNER, _MAYBE_INNER = -6.5, -6.0, -5.0, 5.0, 2.0
#: What outer words, or a form, take from an element around the article: they name its layout.
_LAYOUT = 1.0
#: So many characters outside links are prose that belongs to the article around them.
_PROSE = 200


@dataclass
class Block:
    """Text between two block-level tags, with what surrounds it."""

    container: int
    evidence: float
    heading: bool = False
    pieces: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join(unescape("".join(self.pieces)).split())


def _evidence(tag: str, attributes: str, around: float, holds_article: bool, prose: int, page_prose: int) -> float:
    """Evidence for the text inside an element, given that of the element around it.

    ``holds_article`` tells whether the page's article is this element or lies inside it;
    ``prose`` and ``page_prose`` are the characters outside links in the element and the page.
    """
    if tag == "body" or around == _APART:
        return around
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower().replace("_", "-") if attributes else ""
    if tag in _ENDS_PAGE_PART or (attributes and _UNSHOWN.search(attributes)):
        return _APART
    # A name alone does not remove a part that holds most of the page, or much prose of the article.
    telling = prose * 2 > page_prose or (around >= _INNER and prose >= _PROSE)
    side = tag == "form" or (names and _SIDE_WORDS.search(names))
    outer = (side and not telling) or (names and _OUTER_WORDS.search(names))
    if holds_article:
        if tag in ("article", "main"):
            return _INNER
        if outer:
            return around - _LAYOUT
    if outer or around == _OUTER:
        return _OUTER
    if tag in ("article", "main"):
        return _INNER
    if around < _INNER and (tag == "header" or (names and _HEAD_WORDS.search(names))):
        return _HEAD
    return max(around, _MAYBE_INNER) if names and _INNER_WORDS.search(names) else around


def read_blocks(html: str) -> list[Block]:
    """The non-empty text blocks of a page, in page order."""
    blocks: list[Block] = []
    open_elements: list[tuple[str, int]] = [("", 0)]
    # Tag, attributes and surrounding element of each container, and those that hold a main element or the first article.
    elements: list[tuple[str, str, int]] = [("body", "", 0)]
    holders: set[int] = set()
    opened: Counter[str] = Counter()
    current = Block(0, 0.0)
    in_link = False

    def close(heading: bool = False) -> Block:
        nonlocal in_link
        if current.pieces:
            blocks.append(current)
        in_link = False
        return Block(open_elements[-1][1], 0.0, heading)

    def add(text: str) -> None:
        if text and (current.pieces or not text.isspace()):
            current.pieces.append(text)
            current.linked += len(text) * in_link

    at = 0
    for found in _MARKUP.finditer(html):
        add(html[at : found.start()])
        at = found.end()
        tag = (found[4] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "a":
                in_link = not found[3]
            elif tag == "br":
                add(" ")
            continue
        if tag in _CONTAINERS:
            if not found[3]:
                elements.append((tag, found[5], open_elements[-1][1]))
                open_elements.append((tag, len(elements) - 1))
                opened[tag] += 1
                if tag == "main" or (tag == "article" and not holders and not any(opened[t] for t in _ENDS_PAGE_PART)):
                    # Whatever is around a holder is one already.
                    for _, i in reversed(open_elements):
                        if i in holders:
                            break
                        holders.add(i)
            elif opened[tag]:
                last = ""
                while last != tag:
                    last, _ = open_elements.pop()
                    opened[last] -= 1
        current = close(tag[0] == "h" and tag[1:].isdigit())
    add(html[at:])
    close()
    prose = [0] * len(elements)
    for block in blocks:
        prose[block.container] += sum(map(len, block.pieces)) - block.linked
    for i in range(len(elements) - 1, 0, -1):
        prose[elements[i][2]] += prose[i]
    evidence = [0.0]
    for i, (tag, attributes, around) in enumerate(elements[1:], 1):
        evidence.append(_evidence(tag, attributes, evidence[around], i in holders, prose[i], prose[0]))
    for block in blocks:
        block.evidence = evidence[block.container]
    return blocks


# Scores and the cut -----------------------------------------------------------

_SAME_CONTAINER, _NEXT_TO, _CONTAINER_MATES = 1.0, 0.4, 0.5


def block_score(block: Block, text: str) -> float:
    """Log-odds that a block is content."""
    raw = sum(map(len, block.pieces))
    score = block.evidence + min(len(text), 200) / 100 + 0.3
    score += 0.5 * (text[-1:] in ".!?:;\"'»”)") + 0.5 * block.heading
    return score - 4 * (block.linked > 0.6 * raw) * (block.evidence < _INNER)


def smoothness(blocks: list[Block]) -> dict[tuple[int, int], float]:
    """Weights between neighbours, and between one block of a container and the next."""
    edges: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if i:
            edges[i - 1, i] = _SAME_CONTAINER if blocks[i - 1].container == block.container else _NEXT_TO
        if block.container in last and last[block.container] < i - 1:
            edges[last[block.container], i] = _CONTAINER_MATES
        last[block.container] = i
    return edges


def minimum_cut(scores: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """The labelling that minimises the scores denied plus the weights of edges cut; true means content."""
    n = len(scores)
    scores = list(scores)
    near: list[dict[int, float]] = [{} for _ in range(n)]
    for (a, b), weight in edges.items():
        near[a][b] = near[b][a] = near[a].get(b, 0) + weight
    label: list[bool | None] = [None] * n
    pending = deque(range(n))
    while pending:
        i = pending.popleft()
        if label[i] is None and abs(scores[i]) >= sum(near[i].values()):
            label[i] = scores[i] > 0
            for j, weight in near[i].items():
                scores[j] += weight if label[i] else -weight
                del near[j][i]
                pending.append(j)
    rest = [i for i in range(n) if label[i] is None]
    if rest:
        for i, side in zip(rest, _content_side(rest, scores, near), strict=True):
            label[i] = side
    return [bool(x) for x in label]


def _content_side(nodes: list[int], scores: list[float], near: list[dict[int, float]]) -> list[bool]:
    """Maximum flow from content to boilerplate by shortest paths in levels; who can still be reached is content."""
    room: dict[int, dict[int, float]] = {i: dict(near[i]) for i in nodes}
    source, sink = -1, -2
    room[source], room[sink] = {}, {}
    for i in nodes:
        a, b = (source, i) if scores[i] > 0 else (i, sink)
        room[a][b] = abs(scores[i])
        room[b].setdefault(a, 0.0)
    while True:
        level, queue = {source: 0}, deque([source])
        while queue:
            i = queue.popleft()
            for j, free in room[i].items():
                if free > 1e-9 and j not in level:
                    level[j] = level[i] + 1
                    queue.append(j)
        if sink not in level:
            return [i in level for i in nodes]
        ways = {i: list(room[i]) for i in level}
        path = [source]
        while path:
            i = path[-1]
            if i == sink:
                steps = list(zip(path[:-1], path[1:], strict=True))
                flow = min(room[a][b] for a, b in steps)
                for a, b in steps:
                    room[a][b] -= flow
                    room[b][a] += flow
                full = next(k for k, (a, b) in enumerate(steps) if room[a][b] <= 1e-9)
                del path[full + 1 :]
                continue
            while ways[i] and not (room[i][ways[i][-1]] > 1e-9 and level.get(ways[i][-1]) == level[i] + 1):
                ways[i].pop()
            if ways[i]:
                path.append(ways[i][-1])
            else:
                path.pop()
                if path:
                    ways[path[-1]].pop()


def main_text(html: str | None) -> str:
    """The article of a page: its content blocks, joined by empty lines."""
    blocks = [(b, t) for b in read_blocks(html or "") if (t := b.text())]
    if not blocks:
        return ""
    content = minimum_cut([block_score(b, t) for b, t in blocks], smoothness([b for b, _ in blocks]))
    return "\n\n".join(t for (_, t), keep in zip(blocks, content, strict=True) if keep)


def with_main_text(pages: DataFrame, html: str = "html", keep: list[str] | None = None) -> tuple[DataFrame, str]:
    """Append a struct with the main ``text`` of each page; returns also the struct's name."""
    name = free_name(pages.columns, "main")

    def compute(column: pa.Array) -> dict[str, object]:
        return {"text": pa.array((main_text(page.as_py()) for page in column), pa.string())}

    return with_struct(pages, name, T.StructType([T.StructField("text", T.StringType())]), html, compute, keep), name


def run_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages, name = with_main_text(table(spark, data_dir, "pages"), keep=["page_id", "url"])
    text = F.col(f"{name}.text")
    return pages.select("page_id", "url", text.alias("text"), F.length(text).cast("long").alias("n_chars"))
