"""Main text of web pages.

Every page becomes a tree of its block elements.  Boosted trees judge each element by the
amount and density of text and links below it, the words in its attributes, its depth and how
it compares with its siblings.  They learn from pages whose markup says what is what, partly
with that markup hidden, and so also serve pages that say nothing.  The judgements of a page
are then decoded together: dropping an element drops everything in it, and a kept element has
only kept ones above it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm.boosting import Trees, boosted
from cohortscope.llm.common import sampled, table

CONTENT_TAGS = {"article", "main"}
OTHER_TAGS = {"nav", "aside", "footer", "header", "form", "menu", "dialog"}
TEXT_TAGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "figcaption", "dd", "dt"}
LIST_TAGS = {"ul", "ol", "li", "dl", "table", "tbody", "thead", "tfoot", "tr", "td", "th"}
PLAIN_TAGS = {"html", "body", "div", "section", "figure", "address", "details", "summary", "fieldset", "center", "hr"}
BLOCKS = CONTENT_TAGS | OTHER_TAGS | TEXT_TAGS | LIST_TAGS | PLAIN_TAGS
#: Elements whose text no reader sees, or sees as controls.
SILENT = {"head", "script", "style", "noscript", "template", "svg", "select", "button", "textarea", "iframe", "object",
          "canvas", "video", "audio", "math", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: What an opening tag closes if it is still open.
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
          "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
#: Words in class, id and role that name an element's purpose.
CONTENT_WORDS = {"article", "articlebody", "content", "entry", "main", "post", "story", "text"}
OTHER_WORDS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie",
               "cookies", "consent", "disqus", "footer", "form", "header", "login", "menu", "modal", "nav", "navbar",
               "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related", "replies", "reply",
               "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar",
               "widget"}
#: Log-odds that what the markup says is right, before anything is learned.
PRIOR = 4.0
_WORD = re.compile(r"[a-z]+|\d+")
_STOPS = re.compile(r"[.,;:!?。，]")


class Page(HTMLParser):
    """Block elements in page order, each with parent, purpose and text figures, and the text blocks."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parent, self.depth = ["html"], [-1], [0]
        self.good, self.bad = [0], [0]
        self.texts: list[tuple[int, str]] = []
        self.chars, self.linked, self.stops = [0], [0], [0]
        self.open, self.silent, self.links, self.held = [0], [], 0, []
        self.feed(html)
        self.close()
        self._block()

    def _block(self) -> None:
        """End the text block that the held strings make up."""
        if self.held:
            text = " ".join("".join(self.held).split())
            self.held = []
            if text:
                self.texts.append((self.open[-1], text))
                self.chars[self.open[-1]] += len(text)
                self.stops[self.open[-1]] += len(_STOPS.findall(text))

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.held.append("\n")
        if self.silent or tag in SILENT:
            if tag == "body":
                self.silent = []
            elif tag not in VOID:
                self.silent.append(tag)
                return
        if tag == "a":
            self.links += 1
        if tag not in BLOCKS or tag in ("html", "body"):
            return
        self._block()
        closes = CLOSES.get(tag, {"p"})
        while len(self.open) > 1 and self.tags[self.open[-1]] in closes:
            self.open.pop()
        if tag in VOID:
            return
        words = {w for k, v in attrs if v and k in ("class", "id", "role", "itemprop") for w in _WORD.findall(v.lower())}
        self.parent.append(self.open[-1])
        self.depth.append(self.depth[self.open[-1]] + 1)
        self.tags.append(tag)
        self.good.append(len(words & CONTENT_WORDS))
        self.bad.append(len(words & OTHER_WORDS))
        for figures in (self.chars, self.linked, self.stops):
            figures.append(0)
        self.open.append(len(self.tags) - 1)

    def handle_endtag(self, tag):
        if self.silent:
            if tag in self.silent:
                del self.silent[self.silent.index(tag):]
            return
        if tag == "a":
            self.links = max(0, self.links - 1)
        elif tag in BLOCKS and tag not in ("html", "body"):
            self._block()
            for i in range(len(self.open) - 1, 0, -1):
                if self.tags[self.open[i]] == tag:
                    del self.open[i:]
                    break

    def handle_data(self, data):
        if not self.silent:
            self.held.append(data)
            if self.links:
                self.linked[self.open[-1]] += len(data)

    def purpose(self) -> np.ndarray:
        """Per element 1 if its markup, or what it stands in, calls it content, -1 if something else, or 0."""
        state = np.zeros(len(self.tags), dtype=np.int8)
        for i, tag in enumerate(self.tags):
            above = state[self.parent[i]] if i else 0
            other = self.bad[i] or tag in OTHER_TAGS and not (tag == "header" and above == 1)
            state[i] = -1 if other or above == -1 else 1 if self.good[i] or tag in CONTENT_TAGS else above
        return state

    def labels(self) -> np.ndarray | None:
        """Whether each element holds main text, by its markup; None if nothing is marked as content."""
        state = self.purpose()
        if not (state == 1).any():
            return None
        holds = (state == 1) & (np.array(self.chars) > 0)
        for i in range(len(state) - 1, 0, -1):
            holds[self.parent[i]] |= holds[i]
        return holds

    def features(self, hidden: bool = False) -> np.ndarray:
        """A row per element.  ``hidden``: as if the markup didn't tell purposes."""
        n = len(self.tags)
        parent = np.array(self.parent)
        sums = np.array([self.chars, self.linked, self.stops, [1] * n], dtype=float)
        before = np.cumsum(sums[0]) - sums[0]
        children = np.bincount(parent[1:], minlength=n)
        for i in range(n - 1, 0, -1):
            sums[:, parent[i]] += sums[:, i]
        chars, linked, stops, elements = sums
        purpose = np.zeros(n) if hidden else self.purpose()
        kind = np.array([2 if t in TEXT_TAGS else 1 if t in LIST_TAGS else 0 for t in self.tags])
        above = np.maximum(parent, 0)
        total = max(1.0, chars[0])
        return np.stack([purpose, purpose[above], kind, np.minimum(self.depth, 20), np.log1p(chars),
                         linked / np.maximum(chars, 1), 100 * stops / (chars + 20), chars / elements, children,
                         chars / np.maximum(chars[above], 1), children[above], chars / total, before / total], axis=1)


def decoded(parent: list[int], log_odds: np.ndarray) -> np.ndarray:
    """The likeliest kept elements such that all elements above a kept one are kept."""
    yes, no = -np.logaddexp(0, -log_odds), -np.logaddexp(0, log_odds)
    keep, drop = yes.copy(), no.copy()
    for i in range(len(parent) - 1, 0, -1):
        keep[parent[i]] += max(keep[i], drop[i])
        drop[parent[i]] += drop[i]
    kept = keep > drop
    kept[0] = True
    for i in range(1, len(parent)):
        kept[i] &= kept[parent[i]]
    return kept


def fit(pages: DataFrame, most: int = 2_000) -> Trees:
    """Learn from about ``most`` of ``pages`` (page_id, html), chosen by a hash of both, or all if they are fewer."""
    sample = sampled(pages.where("html is not null"), most, "page_id", "html").select("html")

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for html in batch.column("html").to_pylist():
                page = Page(html)
                if (y := page.labels()) is not None:
                    x = np.concatenate([page.features(), page.features(hidden=True)])
                    yield pa.RecordBatch.from_pydict({"x": [x.tobytes()], "y": [np.tile(y, 2).tobytes()]})

    rows = sample.repartition(8).mapInArrow(examples, "x binary, y binary").collect()
    y = np.concatenate([np.frombuffer(r["y"], dtype=bool) for r in rows] or [np.zeros(0, bool)])
    x = np.concatenate([np.frombuffer(r["x"]) for r in rows] or [np.zeros(0)]).reshape(len(y), -1)
    return boosted(x, y.astype(float), prior=PRIOR)


def main_texts(pages: DataFrame, model: Trees) -> DataFrame:
    """``pages`` (page_id, url, html) with the main text: its blocks, joined by line feeds.

    White space inside a block becomes one space.  Null or empty html has an empty text.
    """
    kinds = dict(pages.dtypes)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            read = [Page(html or "") for html in batch.column("html").to_pylist()]
            odds = model.log_odds(np.concatenate([p.features() for p in read])) if read else np.zeros(0)
            at = 0
            for page in read:
                kept = decoded(page.parent, odds[at:at + len(page.tags)])
                at += len(page.tags)
                texts.append("\n".join(text for of, text in page.texts if kept[of]))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, folder, "pages")
    return main_texts(pages, fit(pages)).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
