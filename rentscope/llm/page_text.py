"""Main text of web pages by minimum-cut labelling of their blocks.

A page is cut into blocks at its block-level elements. A classifier gives each
block a cost for being called boilerplate and one for being called content,
from its length, its links, its punctuation and the elements around it. The
costs become capacities from the source and to the sink of a small graph;
neighbouring blocks, and neighbours under the same parent element, are joined
by edges that are stronger the closer they lie in the element tree. The
minimum cut is the labelling with the least total cost, so that an unclear
block follows its surroundings.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rentscope.llm.text import encoded_texts, map_batches
from rentscope.sources.tables import read_table

# A comment, or a tag with its name and attributes. Quoted values may hold "<" and ">", if the quotes match.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*>|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+>|[^<>]*>)""", re.S
)
# An attribute with its value, so that nothing within a value is taken for one.
ATTRIBUTE = re.compile(r"""([^\s"'<>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
NAMING = frozenset("class id role".split())
WORD_IN_NAME = re.compile(r"[a-z]+|[A-Z][a-z]*")

# Elements whose content is no text to read.
SKIPPED = frozenset("script style template noscript iframe object svg math canvas audio video head".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot "
    "th thead tr ul".split()
)
# An opening tag of the left kind ends an open element of the right kinds.
ENDS = {
    "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
    "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"},
}
# Elements past which an implied end does not reach.
SCOPES = frozenset("table ul ol dl div section article aside nav header footer main form blockquote body".split())

# Elements and words in class, id or role that mark what is never part of an article, or usually isn't or is.
NEVER_ELEMENTS = frozenset("nav footer aside menu dialog".split())
# Controls stand within lines of text; what they say is left out and the line goes on.
CONTROLS = frozenset("button select textarea label".split())
NEVER_WORDS = frozenset(
    "nav navigation navbar menu menubar footer sidebar ad ads advert adverts advertisement advertising sponsor "
    "sponsored promo promotion banner cookie cookies consent gdpr notice notices alert popup modal overlay comment "
    "comments disqus reply replies respond share sharing social related recommended newsletter subscribe signup "
    "login search breadcrumb breadcrumbs pagination pager widget toolbar copyright contentinfo complementary".split()
)
# Those of the words that name places where an inner article is not the page's own, either.
OTHER_ARTICLES = frozenset(
    "comment comments disqus reply replies respond related recommended navigation contentinfo complementary".split()
)
# Names that tell what a page has or lacks, or what state it is in, not what the element is.
LAYOUT = re.compile(
    r"(?<!\S)(?:\S*[-_:])?(?:has|with|without|no|is|overflow|js)[-_]\S+"
    r"|(?<!\S)\S+[-_](?:enabled|disabled|visible|active|open|closed|loaded|ready|on|off)(?!\S)", re.I
)
USUALLY_NOT = frozenset("header masthead meta tags byline author toc hidden".split())
USUALLY = frozenset("article main content post entry story body text prose".split())

# What is marked counts almost as never, but an article in it starts afresh: the mark may be on the page's wrapper.
NEVER, MARKED, CONTENT_AROUND, OTHER_AROUND = -8.0, -7.5, 3.0, -2.0
BASE, PER_WORD, MOST_FOR_WORDS, LINKS, SENTENCE, HEADING = -0.8, 0.06, 2.4, -3.0, 0.6, 0.8
CLOSENESS = 1.2
# Elements between two blocks from which on they are as far apart as can be.
FAR = 32
UNITS = 100


@dataclass(eq=False)
class Element:
    name: str
    surroundings: float
    parent: Element | None
    depth: int


@dataclass
class Block:
    text: str
    score: float
    element: Element


def surroundings(name: str, attributes: str, outer: float) -> float:
    """What the element adds to its blocks' scores, given what the elements around it add."""
    if outer == NEVER or name in NEVER_ELEMENTS:
        return NEVER
    words = set()
    if attributes and name not in ("html", "body"):
        for key, value in ATTRIBUTE.findall(attributes):
            key, value = key.lower(), value.strip("\"'")
            if key == "hidden" and value != "until-found" or key == "aria-hidden" and value == "true" or (
                key == "style" and "display:none" in value.replace(" ", "").lower()
            ):
                return NEVER
            if key in NAMING:
                words.update(w.lower() for w in WORD_IN_NAME.findall(LAYOUT.sub("", value)))
    if words & OTHER_ARTICLES:
        return NEVER
    if words & NEVER_WORDS and name != "main" or name == "form" and outer == CONTENT_AROUND:
        return MARKED
    if name in ("article", "main"):
        return CONTENT_AROUND
    if outer == MARKED:
        return MARKED
    if words & USUALLY:
        return CONTENT_AROUND
    if name == "form":
        return OTHER_AROUND
    if name == "header" and outer != CONTENT_AROUND or words & USUALLY_NOT:
        return OTHER_AROUND
    return outer


def score(text: str, linked: int, around: float, heading: bool) -> float:
    """The log odds that a block is content."""
    words = text.count(" ") + 1
    return (
        BASE + around + min(MOST_FOR_WORDS, PER_WORD * words) + LINKS * min(1.0, linked / len(text))
        + SENTENCE * (text[-1] in ".!?:;\"'»”…。") + HEADING * heading
    )


def blocks(page: str) -> list[Block]:
    """The page's blocks of text, scored, in page order."""
    out: list[Block] = []
    open_elements = [Element("", 0.0, None, 0)]
    still_open: Counter[str] = Counter()
    pieces: list[str] = []
    # ``link`` is the number of elements around the link that is open, if any; it ends with them.
    linked, link, at = 0, 0, 0

    def leave(depth: int) -> None:
        nonlocal link
        still_open.subtract(e.name for e in open_elements[depth:])
        del open_elements[depth:]
        if link > depth:
            link = 0

    def finish() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text:
            top = open_elements[-1]
            heading = len(top.name) == 2 and top.name[0] == "h" and top.name[1].isdigit()
            out.append(Block(text, score(text, linked, top.surroundings, heading), top))
        linked = 0

    def read(text: str) -> None:
        nonlocal linked
        if text:
            text = html.unescape(text) if "&" in text else text
            pieces.append(text)
            linked += len(text.strip()) * (link > 0)

    while found := MARKUP.search(page, at):
        read(page[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        name, closing = found[2].lower(), bool(found[1])
        if name in SKIPPED:
            if not closing and not found[3].endswith("/>"):
                end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
                if end or name != "head":
                    at = end.end() if end else len(page)
        elif name in CONTROLS:
            end = not closing and re.compile(rf"<(/?){name}\b[^>]*>", re.I).search(page, at)
            if end and end[1]:
                at = end.end()
        elif name == "a":
            links = not closing and any(key.lower() == "href" for key, _ in ATTRIBUTE.findall(found[3]))
            link = len(open_elements) if links else 0
        elif name == "br":
            pieces.append(" ")
        elif name in BLOCK or name in NEVER_ELEMENTS:
            finish()
            if closing:
                if still_open[name] > 0:
                    depth = len(open_elements) - 1
                    while open_elements[depth].name != name:
                        depth -= 1
                    leave(depth)
            elif name not in EMPTY:
                ended = ENDS.get(name, {"p"})
                for i in range(len(open_elements) - 1, 0, -1):
                    if open_elements[i].name in ended:
                        leave(i)
                    elif open_elements[i].name in SCOPES:
                        break
                outer = open_elements[-1]
                around = surroundings(name, found[3], outer.surroundings)
                open_elements.append(Element(name, around, outer, len(open_elements)))
                still_open[name] += 1
    read(page[at:])
    finish()
    return out


def closeness(a: Block, b: Block) -> float:
    """Falls with the number of elements between two blocks in the tree."""
    x, y, between = a.element, b.element, 0
    while x is not y and between < FAR:
        if x.depth >= y.depth:
            x, y = y, x
        y, between = y.parent, between + 1
    return CLOSENESS / max(1, between)


def edges(found: list[Block]) -> list[tuple[int, int, float]]:
    """Each block with the next one, and with the next one under the same parent element."""
    out, last = [], {}
    for i, block in enumerate(found):
        if i:
            out.append((i - 1, i, closeness(found[i - 1], block)))
        parent = block.element.parent
        if last.get(parent, i - 1) != i - 1:
            out.append((last[parent], i, closeness(found[last[parent]], block)))
        last[parent] = i
    return out


def source_side(scores: list[float], joined: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes a minimum cut leaves with the source.

    A positive score is the capacity from the source, a negative one that to
    the sink. Flow is pushed along shortest paths, level by level, in whole
    units, so the result doesn't depend on rounding.
    """
    n = len(scores)
    source, sink = n, n + 1
    ends: list[int] = []
    room: list[int] = []
    out: list[list[int]] = [[] for _ in range(n + 2)]

    def join(a: int, b: int, there: float, back: float) -> None:
        for x, y, capacity in ((a, b, there), (b, a, back)):
            out[x].append(len(ends))
            ends.append(y)
            room.append(round(capacity * UNITS))

    for i, s in enumerate(scores):
        join(*((source, i) if s > 0 else (i, sink)), abs(s), 0)
    for a, b, weight in joined:
        join(a, b, weight, weight)

    while True:
        level = [-1] * (n + 2)
        level[source] = 0
        waiting = deque([source])
        while waiting:
            a = waiting.popleft()
            for e in out[a]:
                if room[e] and level[ends[e]] < 0:
                    level[ends[e]] = level[a] + 1
                    waiting.append(ends[e])
        if level[sink] < 0:
            return [x >= 0 for x in level[:n]]
        tried = [0] * (n + 2)
        path: list[int] = []
        a = source
        while True:
            if a == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                path.clear()
                a = source
            while tried[a] < len(out[a]):
                e = out[a][tried[a]]
                if room[e] and level[ends[e]] == level[a] + 1:
                    break
                tried[a] += 1
            if tried[a] < len(out[a]):
                path.append(out[a][tried[a]])
                a = ends[path[-1]]
            elif path:
                a = ends[path.pop() ^ 1]
                tried[a] += 1
            else:
                break


def main_text(page: str | None) -> str:
    """The content blocks of a page, joined by line feeds; empty for null or if there are none.

    If all blocks agree in sign, no cut can change a label and none is computed.
    """
    found = blocks(page or "")
    scores = [b.score for b in found]
    if not found or max(scores) <= 0:
        return ""
    kept = [True] * len(found) if min(scores) > 0 else source_side(scores, edges(found))
    return "\n".join(b.text for b, k in zip(found, kept) if k)


def extracted(pages: DataFrame, page: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row, repeated rows included; other columns are ignored."""
    def extract(batch):
        texts = [main_text((data or b"").decode("utf-8", "replace")) for data in encoded_texts(batch.column(2))]
        return {
            "page_id": batch.column(0), "url": batch.column(1), "text": texts, "n_chars": list(map(len, texts))
        }

    return map_batches(
        pages.select("page_id", "url", page), extract, "page_id long, url string, text string, n_chars long"
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extracted(read_table(spark, tables_dir, "pages"))
