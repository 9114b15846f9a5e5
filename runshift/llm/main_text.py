"""The main text of web pages, as the best-scoring contiguous region of their tokens.

A page is a sequence of words and tags. Words score positive and tags negative, by how often
each kind lies inside and outside the main text of labelled pages; one linear scan finds the
contiguous region of greatest total. Labels come from the pages themselves: those that mark
their main text with a single <article> or <main> element teach the weights that are then
used for every page.

Elements that are never main text, by name or by a word in their class or id, take no part:
they earn no words and are left out of the region's text. The region only finds the article: what
is returned is the whole element it lies in, so a closing list, table or picture stays. A class or id such as "has-sidebar"
may also name the wrapper of a whole page: an element that holds an <article>, a <main> or most
of the page's unlinked words is no aside by its class or id, only parts of it may be.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content is not text of the page.
RAW = ("script", "style", "noscript", "template", "iframe", "svg", "textarea", "title", "object")
# Elements that hold navigation, controls or asides.
ASIDES = ("nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog",
          "head")
# Words in a class or id that mark such content in any element.
ASIDE_WORDS = ("ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs",
               "comment", "comments", "cookie", "consent", "disqus", "footer", "masthead",
               "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
               "pagination", "popup", "promo", "related", "share", "sidebar", "social",
               "sponsor", "sponsored", "subscribe", "toolbar", "widget")
# Elements that do not end a block of text.
INLINE = ("a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn",
          "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small",
          "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr")
BLOCKS = ("address", "article", "blockquote", "body", "center", "dd", "details", "div", "dl",
          "dt", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "li",
          "link", "main", "meta", "ol", "p", "pre", "section", "summary", "table", "tbody",
          "td", "tfoot", "th", "thead", "tr", "ul")
KNOWN = frozenset((*ASIDES, *INLINE, *BLOCKS))
VOID = frozenset(("br", "hr", "img", "input", "link", "meta", "wbr"))
MARKERS = ("article", "main")
CONTAINERS = ("section", "div", "td", "center")  # what else may hold a whole article
WORD, LINKED_WORD = "word", "linked word"
# Counted before any page is read: (inside, outside). They alone decide if no page has labels.
PRIOR = {WORD: (50.0, 5.0), LINKED_WORD: (1.0, 3.0)}
OTHER_PRIOR = (1.0, 3.0)
LEAST_COST, MOST_COST = 0.2, 6.0

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+|[^>]*)>", re.S)
_NAMES = re.compile(r"\b(?:class|id)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_PARTS = re.compile(r"[a-z]+")
_RAW_END = {name: re.compile(rf"</{name}\s*>", re.I) for name in RAW}
_ASIDE_WORDS = frozenset(ASIDE_WORDS)
_WITHIN = frozenset((*INLINE, WORD, LINKED_WORD))  # what a block of text consists of

Token = tuple[str, str, bool]  # kind, text (of words), lies in an aside


def _named_aside(name: str, attributes: str) -> bool:
    """Whether a word in the class or id marks an aside."""
    if not attributes or name in ("html", "body", *MARKERS):
        return False
    return any(not _ASIDE_WORDS.isdisjoint(_PARTS.findall("".join(m).lower()))
               for m in _NAMES.findall(attributes))


def tokens(page: str) -> list[Token]:
    """Words, in runs, and tags of a page, in order. Closing tags start with a slash."""
    found: list[tuple[str, str]] = []
    elements: list[tuple[int, str]] = []  # where each begins, and its attributes
    ends: dict[int, int] = {}  # of those that are closed
    unclosed: dict[str, list[int]] = {}
    at, linked = 0, False
    comment = page.find("<!--", page.rfind("-->") + 1)
    page = page[:comment] if comment >= 0 else page  # one that never ends hides the rest
    last = page.rfind(">") + 1  # no tag begins behind it: looking for one would take long
    endless: set[str] = set()
    while True:
        tag = _TAG.search(page, at, last)
        text = page[at:tag.start() if tag else len(page)]
        if text.strip():
            found.append((LINKED_WORD if linked else WORD, text))
        if tag is None:
            break
        at = tag.end()
        if tag[2] is None:
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if name in _RAW_END:
            if not closing and name not in endless:
                if end := _RAW_END[name].search(page, at):
                    at = end.end()
                else:
                    endless.add(name)
            continue
        if name == "a":
            linked = not closing
        if closing:
            if unclosed.get(name):
                ends[unclosed[name].pop()] = len(found)
        elif name not in VOID:
            unclosed.setdefault(name, []).append(len(found))
            elements.append((len(found), tag[3]))
        found.append(("/" * closing + name, ""))
    aside = _asides(found, elements, ends)
    return [(kind, text, out) for (kind, text), out in zip(found, aside, strict=True)]


def _asides(found: list[tuple[str, str]], elements: list[tuple[int, str]],
            ends: dict[int, int]) -> list[bool]:
    """Which tokens lie in an aside. What is never closed is judged like the rest."""
    aside = [False] * len(found)
    words: list[int] = []  # unlinked ones before each token
    markers: list[int] = []
    after = 0
    for begin, attributes in elements:
        if begin < after or begin not in ends:
            continue
        name, end = found[begin][0], ends[begin] + 1
        if name not in ASIDES:
            if not _named_aside(name, attributes):
                continue
            if not words:
                words = list(accumulate((len(text.split()) if kind == WORD else 0
                                         for kind, text in found), initial=0))
                markers = list(accumulate((kind in MARKERS for kind, _ in found), initial=0))
            if markers[end] > markers[begin] or 2 * (words[end] - words[begin]) > words[-1]:
                continue
        aside[begin:end] = [True] * (end - begin)
        after = end
    return aside


def _kind(token: str) -> str:
    return token if token.lstrip("/") in KNOWN or token in PRIOR else "other tag"


def labelled_counts(page: str) -> Counter:
    """(kind, inside) -> count, for a page that marks its main text exactly once."""
    own = tokens(page)
    for marker in MARKERS:
        places = [i for i, (kind, _, _) in enumerate(own) if kind.lstrip("/") == marker]
        if [own[i][0] for i in places] == [marker, "/" + marker]:
            break
    else:
        return Counter()
    counts: Counter = Counter()
    for i, (kind, text, aside) in enumerate(own):
        if not aside:
            inside = places[0] < i < places[1]
            counts[_kind(kind), inside] += len(text.split()) if text else 1
    return counts


def weights(counts: dict[tuple[str, bool], float]) -> dict[str, float]:
    """Score of each kind of token: one for a plain word, less for a linked one. Tags cost
    between LEAST_COST and MOST_COST."""
    ratio = {}
    for kind in {k for k, _ in counts} | set(PRIOR) | {"other tag"}:
        inside, outside = PRIOR.get(kind, OTHER_PRIOR)
        ratio[kind] = math.log((counts.get((kind, True), 0) + inside)
                               / (counts.get((kind, False), 0) + outside))
    return {kind: 1.0 if kind == WORD else max(-0.5, min(x, 0.5)) if kind == LINKED_WORD
            else -max(LEAST_COST, min(-2 * x, MOST_COST)) for kind, x in ratio.items()}


def _whole_article(own: list[Token], start: int, end: int) -> tuple[int, int]:
    """The <article> or <main> that the region lies in, or else the smallest container around
    it; the region itself if there is neither."""
    unclosed: dict[str, list[int]] = {}
    around: list[tuple[bool, int, int, int]] = []
    for i, (kind, _, _) in enumerate(own):
        name = kind.lstrip("/")
        if name not in MARKERS and name not in CONTAINERS:
            continue
        if kind == name:
            unclosed.setdefault(name, []).append(i)
        elif unclosed.get(name):
            begin = unclosed[name].pop()
            if begin <= start and end <= i + 1:
                around.append((name not in MARKERS, i - begin, begin, i + 1))
    return min(around)[2:] if around else (start, end)


def main_text(page: str, scores: dict[str, float]) -> str:
    """Blocks of the element around the best region, joined by line ends; empty if no word
    scores."""
    own = tokens(page)
    best = total = 0.0
    start, region = 0, (0, 0)
    for i, (kind, text, aside) in enumerate(own):
        score = scores.get(kind, scores["other tag"])
        total += (0 if aside else score * len(text.split())) if text else (
            -LEAST_COST if aside else score)
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, region = total, (start, i + 1)
    if not best:
        return ""
    start, end = _whole_article(own, *region)
    while 0 < start < end and own[start - 1][0].lstrip("/") in _WITHIN:  # whole blocks only
        start -= 1
    while start < end < len(own) and own[end][0].lstrip("/") in _WITHIN:
        end += 1
    blocks, parts = [], []
    for kind, text, aside in [*own[start:end], ("p", "", False)]:
        if text:
            if not aside:
                parts.append(html.unescape(text))
        elif kind == "br":
            parts.append(" ")
        elif kind.lstrip("/") not in _WITHIN:
            if block := " ".join("".join(parts).split()):
                blocks.append(block)
            parts = []
    return "\n".join(blocks)


def learn_weights(pages: DataFrame, html_column: str = "html") -> dict[str, float]:
    """Weights from all pages that mark their main text. The counts that reach the driver
    are one row for each kind of token, a fixed set."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for page in batch.column(0):
                counts.update(labelled_counts(page.as_py() or ""))
        if counts:
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in counts], pa.string()),
                 pa.array([i for _, i in counts], pa.bool_()),
                 pa.array(list(counts.values()), pa.int64())], names=["kind", "inside", "n"])

    rows = (pages.select(F.col(html_column).alias("html"))
            .mapInArrow(counted, "kind string, inside boolean, n bigint")
            .groupBy("kind", "inside").agg(F.sum("n").alias("n")).collect())
    return weights({(r["kind"], r["inside"]): r["n"] for r in rows})


def extract_main_text(pages: DataFrame, html_column: str = "html",
                      keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """One row per page: the columns to keep, ``text`` and ``n_chars`` (code points).

    A NULL or empty page, and one without any main text, gives an empty text. White space
    inside a block becomes one space. Repeated rows are returned as often as they occur.
    """
    scores = learn_weights(pages, html_column)

    @F.arrow_udf("string")
    def extracted(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "", scores) for page in column], pa.string())

    return pages.select(*keep, extracted(F.col(html_column)).alias("text")).select(
        *keep, "text", F.length("text").cast("bigint").alias("n_chars"))
