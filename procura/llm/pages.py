"""Main text of web pages: a minimum cut separates content from boilerplate.

A page becomes a row of text blocks.  For each block a small classifier, from
the elements around it and from its own links and words, gives a cost for
calling it content and one for calling it boilerplate.  The costs are the
capacities from and to the terminals of a flow network; edges between blocks
that follow each other, or stand in the same element, make it costly to part
them, the more so the closer they are in the page's tree.  The maximum flow's
minimum cut is the cheapest labelling of all blocks together.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Comments, elements whose inside is no text, tags, other markup.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|iframe|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>|<[!?/][^>]*>", re.S | re.I)
#: Elements that don't break a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub "
                   "sup time tt u var wbr br input".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Evidence for content (above 0) or boilerplate (below 0) by element.
ELEMENTS = {"article": 8.0, "main": 5.0, "nav": -20.0, "footer": -20.0, "aside": -20.0, "menu": -20.0, "form": -20.0, "button": -20.0,
            "select": -20.0, "dialog": -20.0, "head": -40.0, "header": -12.0}
#: The same by words in an element's class, id or role.
CONTENT = re.compile(r"(?:^|[\s_-])(?:article|content|entry|post|story|main|body)(?:$|[\s_-])")
BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|alert|banner|breadcrumbs?|comments?|respond|replies|consent|cookies?|copyright|disqus|footer|gdpr|login|menu|"
    r"modal|nav\w*|newsletter|notices?|pag(?:er|ination)|popup|promo\w*|recommend\w*|related|search|share|sharing|sidebar|signup|social|sponsor\w*|"
    r"subscribe|toolbar|widget)(?:$|[\s_-])")
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)
#: Cost of parting neighbours, and what it loses with each level between them in the tree.
BOND, FALL = 1.0, 0.5


def _evidence(name: str, attributes: str, outer: float) -> float:
    """What an element says about the text in it, given what those around it say."""
    own = ELEMENTS.get(name, 0.0)
    if name == "header" and outer > 0:  # an article's own heading
        own = 0.0
    if attributes:
        words = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)).lower()
        if words and BOILERPLATE.search(words) and name not in ("body", "html", "article", "main"):
            own -= 20.0
        elif words and CONTENT.search(words):
            own += 4.0
        if HIDDEN.search(attributes):
            own -= 20.0
    return own


def blocks(page: str) -> list[tuple[str, float, tuple]]:
    """The page's blocks as (text, evidence for content, numbers of the elements around it).

    A form or an element named like boilerplate may be around the whole page;
    then it says nothing about the text in it.
    """
    found, doubtful = _blocks(page, frozenset())
    around = _around_the_page(found, doubtful) if doubtful else frozenset()
    return _blocks(page, around)[0] if around else found


def _around_the_page(found: list[tuple[str, float, tuple]], doubtful: dict[int, float]) -> frozenset[int]:
    """Which ``doubtful`` elements hold most of the page's text, with nothing outside that is marked as content."""
    sizes, first, stop = Counter(), {}, {}  # an element's blocks follow each other
    for i, (text, _, around) in enumerate(found):
        for e in doubtful.keys() & around:
            sizes[e] += len(text)
            first.setdefault(e, i)
            stop[e] = i + 1
    half, scores, spared = sum(len(text) for text, _, _ in found) / 2, [score for _, score, _ in found], set()
    for e in sorted(e for e in sizes if sizes[e] > half):  # outer ones first
        a, b = first[e], stop[e]
        best = max(scores[:a] + scores[b:], default=0.0)
        own = max(scores[a:b]) - doubtful[e]
        # Plain text outside has 2 at most; it may be the content if the text inside is no better.
        if best <= 0 or best < 3 < own - best:
            spared.add(e)
            scores[a:b] = [s - doubtful[e] for s in scores[a:b]]
    return frozenset(spared)


def _blocks(page: str, spared: frozenset[int]) -> tuple[list[tuple[str, float, tuple]], dict[int, float]]:
    """The page's blocks, and the evidence of forms and elements named like boilerplate; that of ``spared`` ones doesn't count."""
    doubtful: dict[int, float] = {}
    found, text, linked, size = [], [], 0, 0
    stack, serial, links, at = [("", 0.0, 0)], 0, 0, 0

    def close() -> None:
        nonlocal text, linked, size
        if size:
            plain = " ".join(html.unescape("".join(text)).split())
            if plain:
                score = stack[-1][1] + min(2.0, len(plain) / 100) - 4.0 * (linked / size) + 0.5 * (plain[-1] in ".!?:;\"”»")
                found.append((plain, score - 0.5, tuple(e[2] for e in stack)))
        text, linked, size = [], 0, 0

    for m in MARKUP.finditer(page):
        if m.start() > at:
            part = page[at:m.start()]
            text.append(part)
            size += len(part)
            linked += len(part) if links else 0
        at = m.end()
        name = m[3].lower() if m[3] else ""
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                links = 0 if m[2] else 1
            elif name == "br":
                text.append(" ")
            continue
        close()
        links = 0
        if m[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
        elif name not in VOID:
            if stack[-1][0] == name and name in ("p", "li", "dt", "dd", "td", "th", "tr", "option"):
                stack.pop()
            serial += 1
            own = _evidence(name, m[4], stack[-1][1])
            if own < 0 and (name == "form" or name not in ELEMENTS) and not HIDDEN.search(m[4]):
                doubtful[serial] = own
            stack.append((name, stack[-1][1] + (0.0 if serial in spared else own), serial))
    text.append(page[at:])
    size += len(page) - at
    close()
    return found, doubtful


def minimum_cut(surplus: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source; ``surplus`` is a node's capacity from it (above 0) or to the sink (below 0).

    Flow is pushed in rounds.  A round finds every node's distance from the
    source once, then sends all it can away from the source; so thousands of
    short paths cost one search, not one each.
    """
    room: list[dict[int, float]] = [{} for _ in surplus]
    for a, b, c in edges:
        room[a][b] = room[a].get(b, 0.0) + c
        room[b][a] = room[b].get(a, 0.0) + c
    left, ways = list(surplus), [list(r) for r in room]
    while True:
        far = {i: 0 for i, s in enumerate(left) if s > 1e-9}
        sources, queue, wanted = list(far), deque(far), False
        while queue:
            a = queue.popleft()
            wanted |= left[a] < -1e-9
            for b, c in room[a].items():
                if c > 1e-9 and b not in far:
                    far[b] = far[a] + 1
                    queue.append(b)
        if not wanted:
            return [i in far for i in range(len(left))]
        tried = [0] * len(left)  # ways of each node that lead nowhere in this round
        for source in sources:
            path = [source]
            while left[source] > 1e-9:
                a = path[-1]
                if left[a] < -1e-9:
                    steps = list(zip(path, path[1:]))
                    flow = min(left[source], -left[a], *(room[i][j] for i, j in steps))
                    left[source] -= flow
                    left[a] += flow
                    for i, j in steps:
                        room[i][j] -= flow
                        room[j][i] += flow
                    path = [source]
                    continue
                while tried[a] < len(ways[a]):
                    b = ways[a][tried[a]]
                    if room[a][b] > 1e-9 and far[b] == far[a] + 1:
                        path.append(b)
                        break
                    tried[a] += 1
                else:
                    path.pop()
                    if not path:
                        break
                    tried[path[-1]] += 1


def main_text(page: str | None) -> str:
    """The page's content blocks, joined by blank lines; empty if there are none."""
    found = blocks(page or "")
    edges, last = [], {}
    for i, (_, _, around) in enumerate(found):
        if i:
            before = found[i - 1][2]
            shared = next((k for k, (a, b) in enumerate(zip(around, before)) if a != b), min(len(around), len(before)))
            edges.append((i - 1, i, BOND * FALL ** (len(around) + len(before) - 2 * shared)))
        # The last block in the same element, if others stand between.
        parent = around[-2:][0]
        if last.get(parent, i - 1) < i - 1:
            edges.append((last[parent], i, BOND * FALL))
        last[parent] = i
    keep = minimum_cut([score for _, score, _ in found], edges)
    return "\n\n".join(text for (text, _, _), k in zip(found, keep) if k)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py()) for page in batch.column("html")]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages``, from its whole ``html``.

    Character references are decoded, white space in a block becomes one
    blank.  A null or empty page, or one without content, has an empty text.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(_texts, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))


def extracted_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each of the folder's ``pages``."""
    return page_texts(spark.read.parquet(f"{folder}/pages.parquet"))
