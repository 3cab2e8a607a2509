"""Main text of web pages, chosen by gradient-boosted trees over the page's elements.

A page becomes a tree of block elements with its runs of text as leaves.  Boosted
trees give every node the probability that it holds article text.  One labelling
of the whole tree is then decoded: text can only be kept inside elements that
are kept, and of all such labellings the likeliest wins.  The model learns from
page layouts that are composed with known article text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.boosted_trees import BoostedTrees, boost
from tillflow.llm.page_layouts import ARTICLE_MARK, layouts
from tillflow.llm.tables import table, text_slices

#: Second renderings of a formula, which browsers don't show.
ANNOTATIONS = frozenset(("annotation", "annotation-xml"))
#: Elements that never show text.  A head is none of them: it ends, with or without
#: an end tag, at the first thing that shows, and all it can hold is hidden by itself.
HIDDEN = ANNOTATIONS | frozenset("title script style noscript noframes template iframe object svg canvas audio video".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start and end a block of text, by kind.
BLOCKS = {
    "text": "p pre blockquote address figcaption caption summary dd dt",
    "heading": "h1 h2 h3 h4 h5 h6 hgroup",
    "item": "li",
    "box": "html body div section figure details dialog center",
    "list": "ul ol dl menu",
    "table": "table thead tbody tfoot tr td th",
    "article": "article main",
    "nav": "nav",
    "header": "header",
    "footer": "footer",
    "aside": "aside",
    "form": "form fieldset button select textarea option label legend",
}
KIND = {tag: kind for kind, tags in BLOCKS.items() for tag in tags.split()}
KINDS = list(BLOCKS)
#: Words in class, id and role attributes, by what they say about an element.
HINTS = {
    "article": "article content post entry story main body text blog news page",
    "nav": "nav navigation menu navbar breadcrumb breadcrumbs pagination pager toc tabs",
    "header": "header masthead topbar banner logo branding",
    "footer": "footer copyright legal colophon bottom",
    "aside": "sidebar aside widget rail related recommended more share social sharing tags",
    "notice": "notice cookie cookies consent gdpr alert popup modal overlay newsletter subscribe promo paywall",
    "advert": "ad ads advert advertisement adsense sponsor sponsored sponsors banner dfp",
    "comment": "comment comments reply replies discussion respond disqus",
    "form": "form search login signup signin register contact",
}
HINT = {word: [k for k, words in enumerate(HINTS.values()) if word in words.split()] for words in HINTS.values() for word in words.split()}
#: Start tags that end an open element of these kinds, up to the elements in SCOPES.
ENDS = {"li": ("li",), "dd": ("dd", "dt"), "dt": ("dd", "dt"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
SCOPES = frozenset("ul ol dl menu table select html body".split())
#: Where a tag begins; after the last ``>`` of a page it never ends and shows nothing.
TAG_START = re.compile("<(?=[A-Za-z/!?])")


class Page(HTMLParser):
    """The block elements and text runs of a page, in page order; node 0 is the page."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.hints, self.texts, self.linked = [0], ["html"], [()], [""], [0]
        self.open, self.hidden, self.links, self.run, self.run_linked = [0], [], 0, [], 0
        self.open_tags: Counter[str] = Counter()
        last = html.rfind(">") + 1
        self.feed(html[:last] + TAG_START.split(html[last:], maxsplit=1)[0])
        self.close()
        self.flush()

    def add(self, tag: str, hints: tuple = (), text: str = "", linked: int = 0) -> int:
        self.parents.append(self.open[-1])
        self.tags.append(tag)
        self.hints.append(hints)
        self.texts.append(text)
        self.linked.append(linked)
        return len(self.tags) - 1

    def flush(self) -> None:
        if self.run:
            if text := " ".join("".join(self.run).split()):
                self.add("", (), text, min(self.run_linked, len(text)))
            self.run, self.run_linked = [], 0

    def end_open(self, tags: tuple[str, ...], scopes: frozenset) -> None:
        if not any(map(self.open_tags.__getitem__, tags)):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in tags:
                self.open_tags.subtract(self.tags[i] for i in self.open[depth:])
                del self.open[depth:]
                return
            if tag in scopes:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in HIDDEN:
            self.hidden.append(tag)
        elif self.hidden:
            return
        elif tag == "a":
            self.links += 1
        elif tag == "br":
            self.run.append(" ")
        elif tag == "hr":
            self.flush()
        elif tag in KIND:
            self.flush()
            if KIND[tag] != "form":
                self.end_open(("p",), SCOPES | {"td", "th", "button"})
            if tag in ENDS:
                self.end_open(ENDS[tag], SCOPES)
            self.open_tags[tag] += 1
            words = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower().replace("-", " ").replace("_", " ")
            self.open.append(self.add(tag, tuple(h for w in words.split() for h in HINT.get(w, ()))))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        """Only drawings and formulas know empty elements; elsewhere the slash means nothing."""
        if tag != "svg" and tag not in ANNOTATIONS:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag == "math" and self.hidden[0] in ANNOTATIONS:
                self.hidden.clear()
            elif tag in self.hidden:
                del self.hidden[self.hidden.index(tag) :]
        elif tag == "a":
            self.links = max(0, self.links - 1)
        elif tag in KIND:
            self.flush()
            self.end_open((tag,), frozenset(("td", "th")) if KIND[tag] not in ("table", "box", "article") else frozenset())

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.run.append(data)
            if self.links:
                self.run_linked += len(data)


def features(page: Page) -> np.ndarray:
    """One row per node: subtree size and density, depth, siblings, element kind and attribute words."""
    parents = np.array(page.parents)
    n, up = len(parents), page.parents
    chars = np.array([len(t) for t in page.texts], float)
    links = np.array(page.linked, float)
    stops = np.array([t.count(". ") + t.count(", ") + t.endswith((".", "!", "?")) for t in page.texts], float)
    leaf = np.array([t == "" for t in page.tags], float)
    before = np.cumsum(chars) - chars
    total = max(chars.sum(), 1)
    sums = np.stack([chars, links, stops, leaf, np.ones(n)], axis=1)
    depth = np.zeros(n)
    kinds = np.zeros((n, len(KINDS)), np.float32)
    hints = np.zeros((n, len(HINTS)), np.float32)
    for i, tag in enumerate(page.tags):
        if tag:
            kinds[i, KINDS.index(KIND[tag])] = 1
            if page.hints[i]:
                hints[i, list(page.hints[i])] = 1
    above = np.zeros((n, len(KINDS) + len(HINTS)), np.float32)
    own = np.concatenate([kinds, hints], axis=1)
    for i in range(1, n):
        depth[i] = depth[up[i]] + 1
        np.maximum(above[up[i]], own[up[i]], out=above[i])
    for i in range(n - 1, 0, -1):
        sums[up[i]] += sums[i]
    siblings = np.bincount(parents[1:], minlength=n)
    order = np.argsort(parents[1:], kind="stable")
    index = np.zeros(n)
    index[1:][order] = np.arange(n - 1) - np.repeat(np.cumsum(siblings) - siblings, siblings)
    size = np.maximum(sums[:, 0], 1)
    numbers = [
        np.log1p(sums[:, 0]),
        sums[:, 1] / size,
        100 * sums[:, 2] / size,
        np.log1p(sums[:, 0] / np.maximum(sums[:, 3], 1)),
        np.log1p(sums[:, 4]),
        depth,
        before / total,
        sums[:, 0] / size[parents],
        index / np.maximum(siblings[parents], 1),
        np.log1p(siblings[parents]),
        leaf,
    ]
    return np.concatenate([np.stack(numbers, axis=1), own, above], axis=1).astype(np.float32)


def decode(parents: list[int], logits: np.ndarray) -> np.ndarray:
    """The likeliest labelling in which every kept node's parent is kept too."""
    gain = logits.astype(float).tolist()
    for i in range(len(parents) - 1, 0, -1):
        if gain[i] > 0:
            gain[parents[i]] += gain[i]
    kept = np.zeros(len(parents), bool)
    kept[0] = gain[0] > 0
    for i in range(1, len(parents)):
        kept[i] = kept[parents[i]] and gain[i] > 0
    return kept


def train(pages: int = 500, seed: int = 5) -> BoostedTrees:
    """Learns from composed layouts whose article text is marked."""
    rows, labels = [], []
    for html in layouts(pages, seed):
        page = Page(html)
        holds = np.array([ARTICLE_MARK in t for t in page.texts])
        for i in range(len(holds) - 1, 0, -1):
            holds[page.parents[i]] |= holds[i]
        rows.append(features(page))
        labels.append(holds)
    return boost(np.concatenate(rows), np.concatenate(labels))


def extract(model: BoostedTrees, pages: list[str]) -> list[str]:
    """The article text of each page, blocks parted by an empty line."""
    parsed = [Page(html) for html in pages]
    if not parsed:
        return []
    logits = model.logits(np.concatenate([features(p) for p in parsed]))
    out, start = [], 0
    for page in parsed:
        kept = decode(page.parents, logits[start : start + len(page.tags)])
        start += len(page.tags)
        out.append("\n\n".join(t for t, keep in zip(page.texts, kept) if keep and t))
    return out


def main_text(html: Column, model: BoostedTrees) -> Column:
    """The main text of each whole page; empty for null and for pages without any."""

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([t for _, pages in text_slices(batch) for t in extract(model, pages)], dtype=object)

    return text(html)


def extract_pages(spark: SparkSession, source: str) -> DataFrame:
    """The main text and its length in characters for every page."""
    pages = table(spark, source, "pages").select("page_id", "url", main_text(F.col("html"), train()).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))
