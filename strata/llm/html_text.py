"""Main text of web pages by minimum-cut labelling.

A page is divided into blocks of text. A linear classifier on the names of a
block's ancestors, its links and its length says what it costs to take the block
for content or for boilerplate; these costs are the capacities to the two
terminals of a graph. Blocks that follow each other or are children of the same
element are joined by edges that cost something to cut, less the further apart
they are in the document tree and the more their evidence differs. The minimum cut, found as a maximum flow, labels
all blocks at once, so a short paragraph amid an article stays and a long text in a
side bar goes.

Scripts, styles and other invisible elements have no blocks. Where one is never closed,
only a script or style takes the rest of the page along. Character references
are decoded, white space inside a block becomes one space, and the content blocks
are joined by one space in page order. A null page, like one without content, gives
an empty text. Pages are never cut and rows that repeat are treated alike. An
empty table gives an empty result.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import record_batch, small_batches
from strata.sources.tables import read_table

# Elements whose text is never shown as part of the page.
INVISIBLE = frozenset("head script style noscript template iframe object svg math canvas audio video "
                      "select textarea title".split())
# Those that can't hold another of their kind: the first end tag ends them.
UNNESTED = frozenset("head script style iframe textarea title".split())
# Elements that don't interrupt the text they stand in.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark "
                   "q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A new element of the first kind ends an open one of the second.
ENDS = {tag: frozenset(["p"]) for tag in
        "p div article section aside header footer nav form ul ol dl table h1 h2 h3 h4 h5 h6 pre "
        "blockquote main figure hr address fieldset".split()} | {
    "li": frozenset(["li", "p"]), "dt": frozenset(["dt", "dd", "p"]), "dd": frozenset(["dt", "dd", "p"]),
    "tr": frozenset(["tr", "td", "th", "p"]), "td": frozenset(["td", "th", "p"]),
    "th": frozenset(["td", "th", "p"]), "option": frozenset(["option"])}
# Words of class, id and role that mark boilerplate or content.
BOILERPLATE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored sponsors promo promotion "
    "banner banners cookie cookies consent gdpr notice notices alert popup modal overlay nav navbar "
    "navigation menu menus breadcrumb breadcrumbs sidebar side aside widget widgets footer foot header "
    "masthead topbar toolbar comment comments commentlist disqus reply replies respond discussion "
    "reactions share sharing social related recommended recommendations newsletter subscribe "
    "subscription signup login search pagination pager copyright legal disclaimer tags skip hidden "
    "complementary contentinfo dialog form".split())
# With these a name tells about the page's layout, as in "has-sidebar".
LAYOUT_WORDS = frozenset("has with no without".split())
CONTENT_WORDS = frozenset("article content main post entry story body text".split())
# What elements and words add to the evidence that a block is content.
TAG_WEIGHTS = {"nav": -9.0, "footer": -9.0, "aside": -9.0, "form": -9.0, "button": -9.0, "dialog": -9.0,
               "menu": -9.0, "header": -7.0, "article": 6.0, "main": 4.0, "p": 1.0, "h1": 1.5,
               "h2": 0.5, "h3": 0.5, "pre": 1.0, "blockquote": 1.0}
BOILERPLATE_WEIGHT, CONTENT_WEIGHT, LINK_WEIGHT, START_WEIGHT = -14.0, 3.0, -3.0, 0.5
LENGTH_WEIGHT, LONG_TEXT = 2.0, 200
ADJACENT, SIBLING, CONTRAST = 1.0, 0.5, 4.0

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
                    re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _weight(tag: str, attributes: str, inside: float) -> float:
    """The evidence of an element and its ancestors; ``inside`` is that of the ancestors."""
    weight = TAG_WEIGHTS.get(tag, 0.0)
    if tag == "header" and inside > START_WEIGHT:  # an article's own heading
        weight = 0.0
    if attributes and tag not in ("body", "html"):
        names = {w.lower() for found in _NAMES.findall(attributes) for w in _WORDS.findall("".join(found))}
        if names & LAYOUT_WORDS:
            names -= BOILERPLATE_WORDS
        if names & BOILERPLATE_WORDS and not (tag == "article" or inside > START_WEIGHT and names & {"header", "body"}):
            weight += BOILERPLATE_WEIGHT
        elif names & CONTENT_WORDS:
            weight += CONTENT_WEIGHT
        if _HIDDEN.search(attributes):
            weight += BOILERPLATE_WEIGHT
    return weight


def element_ends(page: str, tag: str) -> dict[int, int]:
    """Where each element of an invisible kind ends, by its start; those never closed are missing."""
    ends: dict[int, int] = {}
    opened: list[int] = []
    for found in re.finditer(rf"<(/?){tag}(?=((?:[\s/][^>]*)?)>)", page, re.I):
        if not found[1]:
            if not found[2].endswith("/"):
                opened.append(found.start())
            continue
        while opened:
            ends[opened.pop()] = found.end(2) + 1
            if tag not in UNNESTED:
                break
    return ends


def page_blocks(page: str) -> tuple[list[str], list[float], list[tuple[int, ...]]]:
    """The texts of a page's blocks, the evidence that each is content, and its place in the tree."""
    texts: list[str] = []
    evidence: list[float] = []
    places: list[tuple[int, ...]] = []
    stack: list[tuple[str, float, int]] = [("", START_WEIGHT, 0)]  # tag, evidence, number
    parts: list[str] = []
    linked = number = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            texts.append(text)
            share = min(1.0, linked / len(text))
            evidence.append(stack[-1][1] + LINK_WEIGHT * share
                            + LENGTH_WEIGHT * min(1.0, len(text) / LONG_TEXT) * (1 - share))
            places.append(tuple(n for tag, _, n in stack if tag not in INLINE))
        parts.clear()
        linked = 0

    at, end = 0, len(page)
    closed: dict[str, dict[int, int]] = {}
    while at < end:
        token = _TOKEN.search(page, at)
        stop = token.start() if token else end
        if stop > at:
            parts.append(page[at:stop])
            if any(tag == "a" for tag, _, _ in stack[-3:]):
                linked += stop - at
        if not token:
            break
        at = token.end()
        tag = (token[2] or "").lower()
        if not tag:
            continue
        if tag in INVISIBLE:
            if not token[1] and not token[3].endswith("/"):
                if tag not in closed:
                    closed[tag] = element_ends(page, tag)
                if token.start() in closed[tag]:
                    at = closed[tag][token.start()]
                elif tag in ("script", "style"):
                    at = end
                elif tag == "head" and (body := re.compile(r"<body", re.I).search(page, at)):
                    at = body.start()
            if tag not in ("svg", "math"):
                close_block()
            continue
        if tag not in INLINE:
            close_block()
        if token[1]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
            continue
        if ends := ENDS.get(tag):
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] in ends:
                    del stack[k:]
                    break
                if stack[k][0] not in INLINE:
                    break
        if tag not in VOID and not token[3].endswith("/"):
            number += 1
            inside = stack[-1][1]
            stack.append((tag, inside + _weight(tag, token[3], inside), number))
    close_block()
    return texts, evidence, places


def smoothness(places: list[tuple[int, ...]], evidence: list[float]) -> list[tuple[int, int, float]]:
    """Edges between neighbours in the page and between children of the same element.

    The more the evidence of two blocks differs, the less it costs to part them, so an
    advert doesn't take the paragraphs around it along.
    """
    def alike(a: int, b: int) -> float:
        return 1 / (1 + abs(evidence[a] - evidence[b]) / CONTRAST)

    edges, last_child = [], {}
    for k, place in enumerate(places):
        before = last_child.get(place[:-1])
        if k:
            shared = 0
            for a, b in zip(place, places[k - 1]):
                if a != b:
                    break
                shared += 1
            far = len(place) + len(places[k - 1]) - 2 * shared
            near = ADJACENT / (1 + far / 2) + SIBLING * (before == k - 1)
            edges.append((k - 1, k, near * alike(k - 1, k)))
        if before is not None and before < k - 1:
            edges.append((before, k, SIBLING * alike(before, k)))
        last_child[place[:-1]] = k
    return edges


def minimum_cut(evidence: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay on the source's side when the cheapest edges are cut.

    A node with positive evidence hangs on the source by that capacity, one with
    negative evidence on the sink. Each node of the first kind sends its flow along
    shortest paths. Once none is left, what it still reaches is on the source's side
    for good, and later searches pass it by; so long pages take little more time
    for each block than short ones.
    """
    room: list[dict[int, float]] = [{} for _ in evidence]
    for a, b, w in edges:
        room[a][b] = room[a].get(b, 0.0) + w
        room[b][a] = room[b].get(a, 0.0) + w
    left, kept = list(evidence), [False] * len(evidence)
    for start in range(len(evidence)):
        while left[start] > 1e-9 and not kept[start]:
            parent, queue, sink = {start: start}, deque([start]), None
            while queue and sink is None:
                a = queue.popleft()
                for b, w in room[a].items():
                    if w > 1e-9 and b not in parent and not kept[b]:
                        parent[b] = a
                        if left[b] < -1e-9:
                            sink = b
                            break
                        queue.append(b)
            if sink is None:
                for k in parent:
                    kept[k] = True
                break
            path = [sink]
            while path[-1] != start:
                path.append(parent[path[-1]])
            flow = min(left[start], -left[sink], *(room[a][b] for b, a in zip(path, path[1:])))
            left[start] -= flow
            left[sink] += flow
            for b, a in zip(path, path[1:]):
                room[a][b] -= flow
                room[b][a] += flow
    return kept


def main_text(page: str | None) -> str:
    """The text of a page's content blocks."""
    texts, evidence, places = page_blocks(page or "")
    if not texts:
        return ""
    content = minimum_cut(evidence, smoothness(places, evidence))
    return " ".join(t for t, keep in zip(texts, content) if keep)


def extract_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for every page."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()),
                        ("n_chars", pa.int64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for b in small_batches(batches, "html"):
            texts = [main_text(h) for h in b.column("html").to_pylist()]
            yield record_batch(schema, page_id=b.column("page_id"), url=b.column("url"), text=texts,
                               n_chars=[len(t) for t in texts])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string")
                        .alias("url"), F.col(html_col).alias("html")) \
        .mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(read_table(spark, folder, "pages"))
