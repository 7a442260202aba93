"""Main text of web pages by minimum-cut labelling.

A page is cut into text blocks. For each, costs of calling it content or boilerplate
come from a classifier of its text and from the elements around it; they are the
capacities to the two terminals of a graph. Blocks that follow each other, and blocks
of the same parent element, are joined by edges whose capacity is the cost of labelling
them differently. A maximum flow then finds the labelling of least total cost.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexlane.llm.text import uniform
from hexlane.session import ship_package

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/>])(?:[^>\"']++|\"[^\"]*\"|'[^']*'|[\"'])*+(?<=/)>"  # closed by itself
    r"|<(script|style|noscript|template|textarea|title|select|button|svg|iframe|object|canvas|datalist)(?=[\s/>])(?:[^>\"']++|\"[^\"]*\"|'[^']*'|[\"'])*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+|[^>]*)>"
    r"|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
SPACING = frozenset("br td th img input".split())  # white space, but no new block
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
CLOSED_BY_NEXT = frozenset("p li dt dd tr".split())

BOILERPLATE = frozenset("nav header footer aside menu dialog head".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NAMED = re.compile(r"\b(class|id|role|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(?<!no-)(?<!has-)(?<!with-)(?<!category-)(?<!tag-)(?:ads?|adverts?|advertis\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|alert|popup|modal|overlay|newsletter|subscri\w*"
    r"|comments?|commentlist|disqus|replies|respond|side-?bar|widget|related|recommend\w*|shar(?:e|ing)|social|menu|nav|navbar|navigation|breadcrumbs?"
    r"|footer|masthead|site-?header|page-?header|top-?bar|log-?in|sign-?up|search|pagination|pager|copyright|complementary|contentinfo|skip-?link)(?![a-z])",
    re.IGNORECASE,
)
#: Parts with articles of their own, however long they are.
COMMENTS_NAME = re.compile(r"(?<![a-z])(?:comments?|commentlist|disqus|replies|respond|related|recommend\w*)(?![a-z])", re.IGNORECASE)


@dataclass
class Block:
    text: str
    container: int  # number of the element around the one that holds it
    apart: int  # levels of elements between it and the block before
    marked: tuple[int, ...]  # elements around it that tell a place, outermost first
    linked: int  # characters in links
    place: int = 0  # 1 in the main part, -1 in boilerplate, 0 in neither


def mark_places(found: list[Block], marks: dict[int, tuple[str, str]]) -> None:
    """Set the blocks' places by the tags and names of the marked elements around them.

    A form or an element with a boilerplate name that holds most of the page, and every
    article of it, is a wrapper and says nothing. ``main`` counts whatever is around it.
    """
    loose = {e for e, (tag, name) in marks.items() if tag == "form" or (name and tag not in BOILERPLATE and not COMMENTS_NAME.search(name))}
    around = [b.marked for b in found]
    if loose:
        size, articles, total, every = dict.fromkeys(loose, 0), {e: set() for e in loose}, 0, set()
        for b, path in zip(found, around, strict=True):
            if any(e not in loose and marks[e][0] not in ("article", "main") or COMMENTS_NAME.search(marks[e][1]) for e in path):
                continue
            held = {e for e in path if marks[e][0] in ("article", "main")}
            total += len(b.text)
            every |= held
            for e in loose.intersection(path):
                size[e] += len(b.text)
                articles[e] |= held
        for e in loose:
            # main around the element is no part outside of it
            outside = {a for a in every - articles[e] if marks[a][0] == "article"}
            if not outside and size[e] > total * (0.5 if articles[e] else 0.8):
                marks[e] = ("article" if marks[e][0] == "article" else "", "")
    for b, path in zip(found, around, strict=True):
        for tag, name in (marks[e] for e in path):
            if tag == "main" or (tag == "article" and b.place >= 0 and not name):
                b.place = 1
            elif tag == "article" and b.place >= 0 and not COMMENTS_NAME.search(name):
                b.place = 0  # tag and name disagree
            elif name or tag == "form" or (tag in BOILERPLATE and not (tag == "header" and b.place == 1)):
                b.place = -1


def blocks(page: str) -> list[Block]:
    """The non-empty text blocks of a page in order; unclosed and stray tags are tolerated."""
    found: list[Block] = []
    stack: list[tuple[str, int, tuple[int, ...]]] = [("", 0, ())]  # tag, number, marked elements up to here
    opened: Counter[str] = Counter()
    shared = depth_before = 1  # of the elements around the block before: how many are still open, and were there
    marks: dict[int, tuple[str, str]] = {}  # tag and boilerplate name of the elements that tell a place
    words: list[str] = []
    link_chars, in_link, count = 0, False, 0

    def close() -> None:
        nonlocal link_chars, shared, depth_before
        text = " ".join(html.unescape("".join(words)).split())
        if text:
            container = stack[-2][1] if len(stack) > 1 else 0
            found.append(Block(text, container, max(len(stack), depth_before) - shared, stack[-1][2], min(link_chars, len(text))))
            shared = depth_before = len(stack)
        words.clear()
        link_chars = 0

    at = 0
    for m in TOKEN.finditer(page):
        if m.start() > at:
            text = page[at : m.start()]
            words.append(text)
            if in_link:
                link_chars += len(text)
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link = not m[2]
        if tag in INLINE:
            continue
        if tag in SPACING:
            words.append(" ")
            continue
        close()
        in_link = False
        if m[2]:
            if opened[tag]:
                ended = ""
                while ended != tag:
                    ended = stack.pop()[0]
                    opened[ended] -= 1
                shared = min(shared, len(stack))
            continue
        if tag in VOID:
            continue
        if tag in CLOSED_BY_NEXT and stack[-1][0] == tag:
            stack.pop()
            opened[tag] -= 1
            shared = min(shared, len(stack))
        count += 1
        if not m[4].endswith("/"):
            marked = stack[-1][2]
            # a heading's id repeats its words
            named = NAMED.findall(m[4]) if m[4] and tag not in ("html", "body", "main") else []
            names = " ".join(value for key, value in named if tag not in HEADINGS or key.lower() != "id")
            name = names if names and BOILERPLATE_NAME.search(names) else ""
            # an element inside another of its kind tells nothing new
            if (name or tag in BOILERPLATE or tag in ("article", "main", "form")) and not (marked and marks[marked[-1]] == (tag, name)):
                marks[count] = (tag, name)
                marked = (*marked, count)
            stack.append((tag, count, marked))
            opened[tag] += 1
    words.append(page[at:])
    close()
    mark_places(found, marks)
    return found


def text_features(found: list[Block]) -> np.ndarray:
    """What a block's own text and its neighbours' say: length, links, sentences and place on the page."""
    size = np.array([len(b.text) for b in found], float)
    links = np.array([b.linked for b in found], float) / np.maximum(size, 1)
    stops = np.array([b.text.count(".") + b.text.count(",") for b in found], float)
    closed = np.array([b.text[-1] in ".!?:\"'" for b in found], float)
    long = np.log1p(size) / 5
    around = (np.r_[0, long[:-1]] + np.r_[long[1:], 0]) / 2
    middle = 1 - np.abs(np.linspace(-1, 1, len(found))) if len(found) > 1 else np.ones(len(found))
    return np.column_stack([np.ones(len(found)), long, links, np.minimum(stops, 10) / 10, closed, around, middle])


#: Of the constant, length, links, sentences, a closed end, the neighbours' length and the middle of the page.
USUAL_WEIGHTS = np.array([-2.0, 2.0, -3.0, 1.0, 0.5, 1.0, 0.0])


def least_cut(scores: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes a minimum cut leaves with the source.

    A node with a positive score costs that much if cut off from the source, one with a
    negative score as much if left with it; an edge costs its capacity if cut.
    """
    near: list[dict[int, int]] = [{} for _ in scores]
    for a, b, capacity in edges:
        near[a][b] = near[a].get(b, 0) + capacity
        near[b][a] = near[b].get(a, 0) + capacity
    left = list(scores)  # capacity that remains to the node's own terminal
    # a node whose terminal outweighs all its edges is decided, and so bears on its neighbours
    decided: dict[int, bool] = {}
    todo = list(range(len(scores)))
    while todo:
        a = todo.pop()
        if a in decided or abs(left[a]) < sum(near[a].values()):
            continue
        decided[a] = left[a] > 0
        for b, capacity in near[a].items():
            left[b] += capacity if decided[a] else -capacity
            del near[b][a]
            todo.append(b)
        near[a] = {}
    while True:
        came = {i: i for i, s in enumerate(left) if s > 0 and i not in decided}
        queue, end = deque(came), -1
        while queue and end < 0:
            a = queue.popleft()
            for b, capacity in near[a].items():
                if capacity > 0 and b not in came:
                    came[b] = a
                    if left[b] < 0:
                        end = b
                        break
                    queue.append(b)
        if end < 0:
            return [decided.get(i, i in came) for i in range(len(scores))]
        path = [end]
        while came[path[-1]] != path[-1]:
            path.append(came[path[-1]])
        flow = min(-left[end], left[path[-1]], *(near[a][b] for b, a in zip(path, path[1:], strict=False)))
        left[end] += flow
        left[path[-1]] -= flow
        for b, a in zip(path, path[1:], strict=False):
            near[a][b] -= flow
            near[b][a] += flow


#: Costs in thousandths: of leaving a marked part of the page, of going against the text, and of parting neighbours.
#: Text and neighbours together can outweigh the place.
PLACE_COST, TEXT_COST_LIMIT, NEXT_COST, SIBLING_COST = 4000, 2500, 900, 400


def main_text(page: str, weights: np.ndarray) -> str:
    """The blocks labelled content, joined by empty lines."""
    found = blocks(page)
    if not found:
        return ""
    odds = np.clip(text_features(found) @ weights * 1000, -TEXT_COST_LIMIT, TEXT_COST_LIMIT).astype(int).tolist()
    scores = [s + PLACE_COST * b.place for s, b in zip(odds, found, strict=True)]
    edges, last = [], {}
    for i, b in enumerate(found):
        if i:
            edges.append((i - 1, i, NEXT_COST // (1 + b.apart)))
        if b.container in last:
            edges.append((last[b.container], i, SIBLING_COST))
        last[b.container] = i
    return "\n\n".join(b.text for b, kept in zip(found, least_cut(scores, edges), strict=True) if kept)


def fit_block_classifier(pages: DataFrame, n_pages: int = 400, seed: int = 42) -> np.ndarray:
    """Weights of the text features, by logistic regression.

    Pages that mark their parts (article, nav, footer and so on) give the labels, so that
    pages without such marks can be judged by their text. As those pages may all be laid
    out alike, the weights are held near the usual ones and keep their signs: long text
    with few links is never taken for boilerplate. About ``n_pages`` pages are drawn by a
    hash of page_id.
    """
    total = max(pages.count(), 1)
    drawn = pages.where(uniform(seed, F.col("page_id")) * total < n_pages).select("page_id", "html").toPandas().sort_values(["page_id", "html"])
    x, y = [np.zeros((0, 7))], [np.zeros(0)]
    for page in drawn["html"].dropna():
        found = blocks(page)
        if found:
            place = np.array([b.place for b in found])
            x.append(text_features(found)[place != 0])
            y.append(place[place != 0] > 0)
    x, y = np.concatenate(x), np.concatenate(y).astype(float)
    if not 0 < y.sum() < len(y):
        return USUAL_WEIGHTS  # no page marks its parts
    weights, hold = USUAL_WEIGHTS, len(y) / 20
    for _ in range(30):  # Newton steps
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + hold * (weights - USUAL_WEIGHTS)
        weights = weights - np.linalg.solve((x.T * (p * (1 - p))) @ x + hold * np.eye(7), slope)
    signs = np.sign(USUAL_WEIGHTS)
    return np.where(signs == 0, weights, signs * np.maximum(signs * weights, np.abs(USUAL_WEIGHTS) / 2))


def extract_main_text(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``text``, the main text of ``html``, to every page; empty if it has none or ``html`` is null."""
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page, weights) if page else "" for page in batch], dtype=object)

    return pages.withColumn("text", extract("html"))
