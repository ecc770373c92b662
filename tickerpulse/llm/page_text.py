"""Main text of web pages by a linear-chain conditional random field.

A page is the sequence of its leaf blocks: text between block-level tags.
Each block has features of its ancestors (tags, and words in their class, id
and role, the nearest such element apart from all) and of its text.  The model is trained on labelled pages and labels
whole sequences with Viterbi, so that a short paragraph between long ones is
kept and a long notice in a sidebar is not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickerpulse.llm.labelled_pages import MAIN, labelled_pages

#: Tags that never interrupt a line of text.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is never text of the page.
HIDDEN = "script|style|noscript|template|svg|textarea|iframe"
#: Start tags that end an open paragraph or item of the same name.
REPEATING = frozenset("p li dt dd tr td th option".split())

#: What a tag holds before its end.  A quote that nothing fitting closes is a slip, and ends with the tag.
_WITHIN = r"""(?:[^>"']|"[^"]*"(?=[\s/>])|'[^']*'(?=[\s/>])|["'])*"""
TOKENS = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b{_WITHIN}>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-z][a-z0-9:-]*)({_WITHIN})(?:>|\Z)",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

ANCESTOR_TAGS = "article main section nav header footer aside form head title ul ol table figure blockquote h1 h2 h3 p pre button label".split()
#: Beginnings of words in class, id and role that name a part of the page.
PARTS = {
    "content": ("content", "article", "post", "entry", "story", "body", "main", "text"),
    "menu": ("nav", "menu", "breadcrumb", "toolbar", "tabs", "pagination", "pager", "skip"),
    "edge": ("header", "footer", "masthead", "copyright", "legal", "contentinfo"),
    "side": ("sidebar", "side", "aside", "widget", "related", "recommend", "complementary", "trending"),
    "advert": ("ad", "ads", "advert", "sponsor", "promo", "banner", "teaser"),
    "notice": ("cookie", "consent", "notice", "alert", "popup", "modal", "newsletter", "subscribe", "gdpr"),
    "reader": ("comment", "reply", "replies", "disqus", "discussion", "respond"),
    "form": ("form", "search", "login", "signup", "share", "social"),
}
#: Classes with these first or last words tell the state of a page ("has-sidebar", "menu-open"), not what an element is.
STATES = frozenset("has with no without is js show hide open closed enabled disabled active fixed sticky visible hidden single".split())
#: Elements whose classes describe the page as a whole.
WHOLE = ("html", "body")
_short = frozenset(("ad", "ads", "nav", "side", "form", "body", "main", "text", "post"))


@dataclass
class Block:
    text: str
    tags: frozenset[str]
    parts: frozenset[str]
    nearest: frozenset[str]
    linked: float


def parts_of(attributes: str) -> frozenset[str]:
    """The page parts that an element's class, id and role name."""
    names = [n for m in NAMES.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").lower().split()]
    split = [[w for w in re.split(r"[^a-z]+", name) if w] for name in names]
    words = [w for found in split if found and not STATES & {found[0], found[-1]} for w in found]
    return frozenset(
        part for part, stems in PARTS.items() for w in words for stem in stems
        if w == stem or (stem not in _short and w.startswith(stem))
    )


def blocks(html: str) -> list[Block]:
    """The leaf blocks with text, in page order.  Unclosed and stray tags are tolerated."""
    found: list[Block] = []
    stack: list[tuple[str, frozenset[str]]] = []
    text: list[str] = []
    linked = at = 0

    def flush() -> None:
        nonlocal linked
        joined = " ".join(unescape("".join(text)).split())
        if joined:
            parts = frozenset().union(*(p for _, p in stack))
            nearest = next((p for _, p in reversed(stack) if p), frozenset())
            found.append(Block(joined, frozenset(t for t, _ in stack), parts, nearest, min(1.0, linked / len(joined))))
        text.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        text.append(piece)
        if in_link:
            linked += len(piece.strip())

    in_link = False
    for token in TOKENS.finditer(html):
        add(html[at : token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            in_link = not token[2] if name == "a" else in_link
            if name == "br":
                text.append(" ")
            continue
        flush()
        in_link = False
        names = [t for t, _ in stack]
        if token[2]:
            if name in names:
                del stack[len(names) - 1 - names[::-1].index(name) :]
            continue
        if stack and (names[-1] == "p" or names[-1] == name and name in REPEATING):
            stack.pop()
        if name not in VOID:
            stack.append((name, frozenset() if name in WHOLE else parts_of(token[4] or "")))
    add(html[at:])
    flush()
    return found


def features(page: list[Block]) -> np.ndarray:
    """One row of 0/1 features per block."""
    rows = []
    for b in page:
        n = len(b.text)
        rows.append(
            [1, *(t in b.tags for t in ANCESTOR_TAGS), *(p in b.parts for p in PARTS), *(p in b.nearest for p in PARTS),
             "header" in b.tags and bool(b.tags & {"article", "main"}), n < 25, n < 80, n >= 80, n >= 250,
             b.linked > 0.5, b.text[-1] in ".!?…\"'”»)", "©" in b.text, any(c in b.text for c in ",.;"), "li" in b.tags and b.linked > 0.5]
        )
    return np.array(rows, np.float64)


@dataclass(frozen=True)
class ChainModel:
    """Weights of the block features and of the steps between labels (0: other, 1: main text)."""

    weights: np.ndarray
    steps: np.ndarray

    def label(self, page: list[Block]) -> np.ndarray:
        """The most likely label sequence (Viterbi)."""
        scores = features(page) @ self.weights
        best, back = scores[0], []
        for row in scores[1:]:
            ways = best[:, None] + self.steps
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + row
        labels = [int(best.argmax())]
        for choice in reversed(back):
            labels.append(int(choice[labels[-1]]))
        return np.array(labels[::-1])

    def main_text(self, html: str | None) -> str:
        page = blocks(html or "")
        return "\n".join(b.text for b, keep in zip(page, self.label(page), strict=True) if keep) if page else ""


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    most = x.max(axis=axis, keepdims=True)
    return (most + np.log(np.exp(x - most).sum(axis=axis, keepdims=True))).squeeze(axis)


def train(pages: list[tuple[list[Block], list[int]]], rounds: int = 300, decay: float = 1e-3) -> ChainModel:
    """Maximise the likelihood of the labels by gradient ascent with forward and backward sums."""
    rows = [(features(page), np.eye(2)[labels]) for page, labels in pages]
    width = rows[0][0].shape[1]
    weights, steps = np.zeros((width, 2)), np.zeros((2, 2))
    speed = [np.zeros_like(weights), np.zeros_like(steps)]
    for _ in range(rounds):
        slopes = [-decay * len(rows) * weights, -decay * len(rows) * steps]
        for x, y in rows:
            scores = x @ weights
            ahead, behind = [scores[0]], [np.zeros(2)]
            for row in scores[1:]:
                ahead.append(_log_sum(ahead[-1][:, None] + steps, 0) + row)
            for row in scores[:0:-1]:
                behind.append(_log_sum(steps + row + behind[-1], 1))
            ahead, behind = np.array(ahead), np.array(behind[::-1])
            total = _log_sum(ahead[-1], 0)
            slopes[0] += x.T @ (y - np.exp(ahead + behind - total))
            pairs = ahead[:-1, :, None] + steps + (scores[1:] + behind[1:])[:, None, :] - total
            slopes[1] += y[:-1].T @ y[1:] - np.exp(pairs).sum(axis=0)
        for value, slope, s in zip((weights, steps), slopes, speed, strict=True):
            s += slope**2
            value += 0.3 * slope / np.sqrt(s + 1e-8)
    return ChainModel(weights, steps)


def fit() -> ChainModel:
    """Train on the labelled pages; a block is main text where its text starts with the mark."""
    pages = []
    for html in labelled_pages():
        page = blocks(html)
        labels = [int(b.text.startswith(MAIN)) for b in page]
        for b in page:
            b.text = b.text.removeprefix(MAIN)
        pages.append((page, labels))
    return train(pages)


def extract(pages: DataFrame, model: ChainModel | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page.

    Null and empty pages, and pages without main text, have an empty text.
    Repeated rows are treated one by one and other columns are ignored."""
    shared = pages.sparkSession.sparkContext.broadcast(model or fit())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                texts = [shared.value.main_text(h.as_py()) for h in part["html"]]
                yield pa.RecordBatch.from_arrays(
                    [part["page_id"], part["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["page_id", "url", "text", "n_chars"],
                )

    return pages.selectExpr("cast(page_id as long) page_id", "url", "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long"
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every row of the pages table."""
    return extract(spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet"))
