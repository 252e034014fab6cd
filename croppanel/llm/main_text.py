"""The main text of web pages from boosted trees over their elements.

Every element of a page is described by its place, its text and its
neighbours: depth, the share of its text in links, text for each tag below it,
siblings of the same kind, and whether its name, class or id speaks of content
or of page furniture.  Gradient-boosted trees turn this into the odds that the
element belongs to the article.  They learn from a sample of the pages, in
which elements that say what they are serve as examples.  Half of the examples
hide their names, so that structure and text have to explain them too.

Text directly in the body, with the inline elements around it, is an element of
its own without a name.

The choice is made for the whole tree at once: an element can only be kept when
everything around it is kept, and the best choice under that rule wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Most pages that the training sample holds, about.
SAMPLE_PAGES = 1500
TREES, DEPTH, RATE, BINS = 25, 3, 0.3, 32

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)/?>|<[!?][^>]*>""", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_RAW = {"script", "style", "noscript", "template", "textarea", "title", "svg", "iframe"}
_VOID = {"br", "hr", "img", "input", "meta", "link", "wbr", "source", "col", "area", "base", "embed", "track", "param"}
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
#: An element of the first kind ends when one of the second kind starts.
_ENDED_BY = {
    "p": {"p", "div", "ul", "ol", "table", "section", "article", "aside", "footer", "header", "nav", "form", "blockquote", "pre", "h1", "h2", "h3", "h4", "h5", "h6"},
    "li": {"li"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "option": {"option"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
}
_CONTENT = set("article main content post story entry body text".split())
_FURNITURE = set(
    "nav navigation menu header head footer aside sidebar side form button select ad ads advert advertisement banner sponsor sponsored promo cookie cookies "
    "consent notice alert popup modal newsletter subscribe share social related recommended breadcrumb breadcrumbs pagination comment comments reply replies "
    "respond disqus login signup search widget copyright legal toolbar".split()
)
#: The tag of a run of text directly in one of ``_BODY``.
_RUN, _BODY = "", {"html", "body"}
_ALWAYS_FURNITURE = {"nav", "aside", "footer", "head", "menu", "button", "select"}


@dataclass
class Element:
    tag: str
    parent: int
    depth: int
    furniture: bool = False
    content: bool = False
    chars: int = 0
    link_chars: int = 0
    tags: int = 1
    children: list[int] = field(default_factory=list)


def _names(tag: str, attributes: str) -> tuple[bool, bool]:
    """Whether the tag, class or id speaks of page furniture, and whether of content."""
    words = {tag}
    if "=" in attributes:
        for found in _NAMED.findall(attributes):
            words.update(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", "".join(found)).lower()))
    return tag != "body" and bool(words & _FURNITURE), tag != "body" and bool(words & _CONTENT)


def _role(e: Element, whole: int) -> int:
    """1 for content, -1 for page furniture, else 0.

    A class such as ``has-sidebar`` on an element with most of the page's text
    describes the page, so there only a tag that always means furniture counts.
    """
    return -1 if e.furniture and (2 * e.chars <= whole or e.tag in _ALWAYS_FURNITURE) else int(e.content)


def parse(html: str | None) -> tuple[list[Element], list[tuple[int, str]]]:
    """The elements of a page and its pieces of text, each with the element that holds it; None marks a break between blocks."""
    html = html or ""
    elements, pieces, stack = [Element("html", -1, 0)], [], [0]
    at = 0

    def start(name: str, furniture: bool = False, content: bool = False) -> None:
        elements[stack[-1]].children.append(len(elements))
        elements.append(Element(name, stack[-1], len(stack), furniture, content))
        stack.append(len(elements) - 1)

    while True:
        tag = _TAG.search(html, at)
        text = html[at : tag.start() if tag else len(html)]
        if text:
            if elements[stack[-1]].tag in _BODY and not text.isspace():
                start(_RUN)
            pieces.append((stack[-1], unescape(text)))
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name not in _INLINE:
            pieces.append((stack[-1], None))
        if tag[1]:
            place = next((k for k in range(len(stack) - 1, 0, -1) if elements[stack[k]].tag == name), 0)
            if place:
                del stack[place:]
        elif name in _RAW:
            end = re.compile(rf"</{name}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif name not in _VOID and name != "html":
            if elements[stack[-1]].tag == _RUN and name not in _INLINE:
                stack.pop()
            elif elements[stack[-1]].tag in _BODY and name in _INLINE:
                start(_RUN)
            for k in range(len(stack) - 1, 0, -1):
                open_tag = elements[stack[k]].tag
                if name in _ENDED_BY.get(open_tag, ()):
                    del stack[k:]
                    break
                if open_tag not in _INLINE:
                    break
            start(name, *_names(name, tag[3]))
    return elements, pieces


def features(elements: list[Element], pieces: list[tuple[int, str | None]]) -> np.ndarray:
    """One row of numbers for each element."""
    for owner, text in pieces:
        if text:
            elements[owner].chars += (n := len(text.strip()))
            elements[owner].link_chars += n * (elements[owner].tag == "a")
    for e in reversed(elements[1:]):
        above = elements[e.parent]
        above.chars += e.chars
        above.link_chars += e.chars if e.tag == "a" else e.link_chars
        above.tags += e.tags
    whole = max(1, elements[0].chars)
    rows, around = [], [0] * len(elements)
    for k, e in enumerate(elements):
        siblings = elements[e.parent].children if k else [0]
        above = around[e.parent] if k else 0
        role = _role(e, whole)
        around[k] = -1 if -1 in (above, role) else max(above, role)
        rows.append(
            (role, above, e.depth, np.log1p(e.chars), e.link_chars / max(1, e.chars), e.chars / e.tags, e.chars / whole, len(siblings),
             elements[e.parent].chars / max(1, len(siblings)), len(e.children), k / len(elements), e.tag in _INLINE)
        )
    return np.array(rows, np.float32)


@dataclass
class Trees:
    """Boosted regression trees of equal depth; node k has the children 2k+1 and 2k+2."""

    column: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows), np.float32)
        for column, limit, value in zip(self.column, self.limit, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[np.arange(len(rows)), column[node]] > limit[node])
            total += value[node - len(column)]
        return total


def fit(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Boost trees for the log-odds of ``labels``."""
    inner, leaves = 2**DEPTH - 1, 2**DEPTH
    column, limit, value = np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf, np.float32), np.zeros((TREES, leaves), np.float32)
    edges = [np.unique(np.quantile(rows[:, j], np.linspace(0, 1, BINS)))[:-1] for j in range(rows.shape[1])]
    binned = [np.searchsorted(e, rows[:, j], "left") for j, e in enumerate(edges)]
    total = np.zeros(len(rows))
    for t in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance) + 1e-6
        node = np.zeros(len(rows), np.int64)
        for k in range(inner):
            here = np.flatnonzero(node == k)
            best = 1e-6
            for j, bins in enumerate(binned):
                g, h = (np.cumsum(np.bincount(bins[here], x[here], BINS + 1)) for x in (slope, curve))
                gain = g**2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1)
                cut = int(np.argmax(gain[: len(edges[j])])) if len(edges[j]) else 0
                if len(edges[j]) and gain[cut] > best:
                    best, column[t, k], limit[t, k] = gain[cut], j, edges[j][cut]
            node[here] = 2 * k + 1 + (rows[here, column[t, k]] > limit[t, k])
        leaf = node - inner
        value[t] = RATE * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, curve, leaves) + 1)
        total += value[t][leaf]
    return Trees(column, limit, value)


def choose(elements: list[Element], odds: np.ndarray) -> np.ndarray:
    """The most likely set of kept elements in which every kept one lies inside kept ones."""
    inside, outside = odds.astype(float), -odds.astype(float)
    inside[0], outside[0] = 0.0, 0.0
    for k in range(len(elements) - 1, 0, -1):
        inside[elements[k].parent] += max(inside[k], outside[k])
        outside[elements[k].parent] += outside[k]
    kept = np.ones(len(elements), bool)
    for k in range(1, len(elements)):
        kept[k] = kept[elements[k].parent] and inside[k] > outside[k]
    return kept


def extract(html: str | None, model: Trees) -> str:
    """The main text of a page."""
    elements, pieces = parse(html)
    odds = model.odds(features(elements, pieces))
    odds[[e.tag in _BODY for e in elements]] = 0
    kept = choose(elements, odds)
    if all(e.tag in (_RUN, "html") for e in elements):
        kept[:] = True
    text = "".join(" " if piece is None else piece for owner, piece in pieces if piece is None or kept[owner])
    return " ".join(text.split())


def _examples(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Elements that say what they are, or lie in one that does, with their features."""
    for frame in frames:
        for html in frame.html:
            rows = features(*parse(html))
            said = np.where(rows[:, 1] < 0, -1, np.where(rows[:, 0] != 0, rows[:, 0], rows[:, 1]))
            if (said != 0).any():
                yield pd.DataFrame({"label": (said[said != 0] > 0).astype(int), "row": list(rows[said != 0])})


def _known_examples() -> tuple[list[tuple], list[int]]:
    """What the sample may lack: furniture inside content is furniture, and text without links that fills a page is content."""
    rows, labels = [], []
    for role, above in ((-1, 0), (-1, 1), (1, -1), (0, -1), (-1, -1), (1, 0), (0, 1), (1, 1)):
        for chars in (2, 10, 40, 150, 600, 2000, 8000):
            for links in (0.0, 0.3, 1.0):
                rows += 4 * [(role, above, 4, np.log1p(chars), links, chars / 2, chars / 10000, 4, 500, 1, 0.5, 0)]
                labels += 4 * [int(-1 not in (role, above))]
    for chars in (2, 10, 40, 150, 600, 2000, 8000):
        for tags in (1, 2, 4):
            rows += 4 * [(0, 0, 2, np.log1p(chars), 0.0, chars / tags, 1.0, 1, chars, tags - 1, 0.5, 0)]
            labels += 4 * [1]
    return rows, labels


def train(pages: DataFrame) -> Trees:
    """Learn from a bounded sample of pages."""
    share = min(1.0, SAMPLE_PAGES / max(1, pages.count()))
    drawn = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(1 << 20)) < share * (1 << 20)).select("html")
    sample = drawn.mapInPandas(_examples, "label int, row array<float>").toPandas()
    rows, labels = _known_examples()
    rows = np.array([*sample.row, *rows], np.float32)
    rows[: len(sample) : 2, :2] = 0
    return fit(rows, np.array([*sample.label, *labels], float))


def main_text(pages: DataFrame, model: Trees) -> DataFrame:
    """The main text of every page.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``.  A null or empty
    page, and one without an article, gives an empty text.  Text outside any
    markup is the text of a page that has no markup.  An empty table gives an
    empty result, and further columns of ``pages`` are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def extracted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [extract(html, shared.value) for html in frame.html]
            yield pd.DataFrame({"page_id": frame.page_id, "url": frame.url, "text": texts, "n_chars": [len(t) for t in texts]})

    return pages.select("page_id", "url", "html").mapInPandas(extracted, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main texts of the ``pages`` table."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return main_text(pages, train(pages))
