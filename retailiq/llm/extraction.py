"""Main text of web pages by minimum-cut labelling of their blocks.

A page becomes a row of text blocks. What a block looks like and where it stands
in the page gives it a cost for being labelled content and one for boilerplate;
these are its capacities to the two terminals. Blocks next to each other and blocks
of one parent element are tied by smoothness edges. The minimum cut is the
labelling of least total cost.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailiq.llm.storage import bound_batches

NEXT_TO = 0.6  # smoothness of neighbouring blocks
SAME_PARENT = 0.9  # and of neighbouring blocks with one parent

#: Elements whose text a reader never sees.
HIDDEN = frozenset("script style head title noscript template svg iframe object select textarea button".split())
#: Elements that end one block and start another.
BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Blocks that hold text rather than other blocks; what they stand in is their parent.
LINES = frozenset("p li h1 h2 h3 h4 h5 h6 pre dt dd td th tr tbody thead tfoot caption figcaption summary legend option".split())
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Log-odds of content for blocks inside these elements.
ELEMENTS = {"article": 6.0, "main": 3.0, "nav": -14.0, "footer": -12.0, "aside": -12.0, "form": -12.0, "menu": -12.0, "dialog": -12.0, "header": -4.0}
#: Names in class, id or role that mark parts around the article.
AROUND = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|masthead|menu|nav(?:bar|igation)?|newsletter|notice|pagination|popup|promo\w*|"
    r"related|reply|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget"
)
AROUND_ODDS = -14.0
#: Words that a name may also hold for its subject: "share-buttons", but "market-share". Inside an article the block's text then decides.
EVERYDAY = re.compile("banner|menu|notice|related|share|sharing|social|widget")
EVERYDAY_ODDS = -6.5

# Attributes as browsers read them: a quote opens a string only right after "=".
_value = r"\"([^\"]*+)(?:\"|$)|'([^']*+)(?:'|$)|([^\s>]*+)"
_attribute = re.compile(rf"([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:{_value}))?+")
_any_attribute = _attribute.pattern.replace("(?:", "\0").replace("(", "(?:").replace("\0", "(?:")
_markup = re.compile(rf"<!--.*?(?:-->|$)|<!\[CDATA\[.*?(?:\]\]>|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[\s/]++|{_any_attribute})*+)(?:>|$)", re.DOTALL)
_closed = re.compile(r"(?:^|[\s\"'])/$")
_raw_end = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in ("script", "style", "title", "textarea", "noscript", "iframe")}


def _name_odds(attributes: str, place: float) -> float:
    """Log-odds from an element's class, id and role, given those of its place."""
    names: list[str] = []
    for name, *values in _attribute.findall(attributes):
        if name.lower() in ("class", "id", "role"):
            names += "".join(values).lower().split()
    if any(AROUND.fullmatch(n) for n in names):
        return AROUND_ODDS
    parts = [part for n in names for part in re.split("[^a-z]+", n) if AROUND.fullmatch(part)]
    if parts and place > 0 and all(map(EVERYDAY.fullmatch, parts)):
        return EVERYDAY_ODDS
    return AROUND_ODDS if parts else 0.0


def page_blocks(html: str) -> list[tuple[str, int, float, float]]:
    """(text, parent, odds, linked) of each block: its text, the number of its parent element, the log-odds of its place, the share of linked text."""
    blocks: list[tuple[str, int, float, float]] = []
    stack: list[tuple[str, float, int]] = []  # name, odds with those of the elements around it, number
    texts: list[str] = []
    linked, hidden, links, count, at = 0, 0, 0, 0, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(texts)).split()) if texts else ""
        if text:
            parent = next((s for s in reversed(stack) if s[0] in BLOCKS and s[0] not in LINES), ("", 0.0, 0))
            blocks.append((text, parent[2], stack[-1][1] if stack else 0.0, min(1.0, linked / len(text))))
        texts.clear()
        linked = 0

    while at < len(html):
        m = _markup.search(html, at)
        text = html[at : m.start()] if m else html[at:]
        if text and not hidden:
            texts.append(text)
            linked += len(text) if links else 0
        if not m:
            break
        at = m.end()
        if m[2] is None:
            continue
        name = m[2].lower()
        if name in BLOCKS:
            close()
        if m[1]:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == name), None)
            if depth is not None:
                for left in stack[depth:]:
                    hidden -= left[0] in HIDDEN
                    links -= left[0] == "a"
                del stack[depth:]
            continue
        if name in EMPTY or _closed.search(m[3]) and name not in BLOCKS and name not in HIDDEN:
            continue
        if name in _raw_end:  # what is inside isn't markup
            end = _raw_end[name].search(html, at)
            at = end.end() if end else len(html)
            continue
        if name in ("p", "li") and stack and any(s[0] == name for s in stack[-3:]):  # an open paragraph or item ends here
            depth = max(k for k, s in enumerate(stack) if s[0] == name)
            del stack[depth:]
            hidden, links = sum(s[0] in HIDDEN for s in stack), sum(s[0] == "a" for s in stack)
        odds = stack[-1][1] if stack else 0.0
        odds += ELEMENTS.get(name, 0.0) if not (name == "header" and odds > 0) else 0.0
        if m[3] and name not in ("html", "body", "article", "main"):
            odds += _name_odds(m[3], odds)
        count += 1
        stack.append((name, odds, count))
        hidden += name in HIDDEN
        links += name == "a"
    close()
    return blocks


def minimum_cut(odds: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """The labelling of least cost: -odds for each true label, and the weight of each edge between different labels."""
    near: list[dict[int, float]] = [{} for _ in odds]
    for (a, b), w in edges.items():
        near[a][b] = near[a].get(b, 0.0) + w
        near[b][a] = near[b].get(a, 0.0) + w
    odds = list(odds)
    label: list[bool | None] = [None] * len(odds)
    # A node whose own odds outweigh all its edges keeps their sign in every minimum cut; its edges then count for its neighbours.
    queue = deque(range(len(odds)))
    while queue:
        a = queue.popleft()
        if label[a] is None and abs(odds[a]) >= sum(near[a].values()):
            label[a] = odds[a] > 0
            for b, w in near[a].items():
                odds[b] += w if label[a] else -w
                del near[b][a]
                queue.append(b)
            near[a] = {}
    # Maximum flow among the rest: from nodes with positive odds to those with negative odds, by shortest paths.
    rest = [a for a in range(len(odds)) if label[a] is None]
    left = {a: abs(odds[a]) for a in rest}
    while True:
        before: dict[int, int] = {a: -1 for a in rest if odds[a] > 0 and left[a] > 1e-12}
        queue, end = deque(before), -1
        while queue and end < 0:
            a = queue.popleft()
            for b, w in near[a].items():
                if w > 1e-12 and b not in before:
                    before[b] = a
                    if odds[b] <= 0 and left[b] > 1e-12:
                        end = b
                        break
                    queue.append(b)
        if end < 0:
            for a in rest:
                label[a] = a in before
            return [bool(x) for x in label]
        path = [end]
        while before[path[-1]] >= 0:
            path.append(before[path[-1]])
        flow = min(left[path[-1]], left[end], *(near[b][a] for a, b in zip(path, path[1:])))
        left[path[-1]] -= flow
        left[end] -= flow
        for a, b in zip(path, path[1:]):
            near[b][a] -= flow
            near[a][b] = near[a].get(b, 0.0) + flow


def main_text(html: str | None) -> str:
    """The page's article, one line per block in page order; empty if it has none.

    Character references are decoded and white space inside a block becomes one
    space. A null or empty page gives an empty text; text outside any element
    counts as a block. Tags are read as browsers do: quotes matter only around an
    attribute's value, and a tag that never ends takes the rest of the page.
    """
    blocks = page_blocks(html or "")
    odds = []
    for text, _, place, linked in blocks:
        words = text.count(" ") + 1
        odds.append(place + min(words, 30) / 6 - 0.8 - 3.0 * linked * (place <= 0))
    edges = {(k, k + 1): NEXT_TO + SAME_PARENT * (blocks[k][1] == blocks[k + 1][1]) for k in range(len(blocks) - 1)}
    last: dict[int, int] = {}
    for k, block in enumerate(blocks):
        if (before := last.get(block[1], k)) < k - 1:
            edges[before, k] = SAME_PARENT
        last[block[1]] = k
    return "\n".join(block[0] for block, content in zip(blocks, minimum_cut(odds, edges)) if content)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array([main_text(h) for h in batch.column(2).to_pylist()], pa.string())], ["page_id", "url", "text"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for each row of `pages`, which has page_id, url and html; ids may be null or repeat."""
    bound_batches(pages.sparkSession)
    texts = pages.select("page_id", "url", "html").mapInArrow(_extract, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
