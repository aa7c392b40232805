"""Main text of web pages by a linear-chain conditional random field.

A page is read as a sequence of leaf blocks: runs of text between block-level tags. Each is
described by its ancestor tags, the words in their ``class`` and ``id``, and its text's
shape. The field weighs these together with the label of the block before (main text or
not), is trained on labelled pages, and is decoded by the Viterbi algorithm.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.llm.storage import in_small_batches

# Tags that end the text block before them.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody td "
    "template textarea tfoot th thead title tr ul".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT_TAGS = frozenset("script style noscript template".split())
CLOSED_BY_NEXT = {"p": BLOCK_TAGS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
                  "tr": {"tr"}, "option": {"option"}}
_WORD = re.compile("[a-z]+")
_WHITE = re.compile(r"\s+")


@dataclass(frozen=True)
class Leaf:
    """A text block with its ancestors' tags and ``class`` or ``id`` words, and its share of link text."""

    text: str
    ancestors: frozenset[str]
    linked: float


class _Leaves(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, frozenset[str]]] = []  # open tags, each with what describes it and those around it
        self.open: Counter[str] = Counter()
        self.parts: list[str] = []
        self.linked, self.silent = 0, 0
        self.found: list[Leaf] = []

    def end_block(self) -> None:
        text = _WHITE.sub(" ", "".join(self.parts)).strip()
        if text:
            self.found.append(Leaf(text, self.around(), min(1.0, self.linked / len(text))))
        self.parts, self.linked = [], 0

    def around(self) -> frozenset[str]:
        return self.stack[-1][1] if self.stack else frozenset()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            for i in range(len(self.stack) - 1, -1, -1):
                open_tag = self.stack[i][0]
                if tag in CLOSED_BY_NEXT.get(open_tag, ()):
                    self.leave(i)
                    break
                if open_tag in BLOCK_TAGS:
                    break
        elif tag in ("br", "img"):
            self.parts.append(" ")
        if tag in VOID_TAGS:
            return
        named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        about = frozenset([f"<{tag}>", *("." + w for w in _WORD.findall(named))])
        self.stack.append((tag, self.around() if about <= self.around() else self.around() | about))
        self.open[tag] += 1
        self.silent += tag in SILENT_TAGS

    def leave(self, depth: int) -> None:
        self.silent -= sum(t in SILENT_TAGS for t, _ in self.stack[depth:])
        self.open.subtract(t for t, _ in self.stack[depth:])
        del self.stack[depth:]

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if self.open[tag]:
            self.leave(next(i for i in range(len(self.stack) - 1, -1, -1) if self.stack[i][0] == tag))

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            if self.open["a"]:
                self.linked += len(data)


def leaf_blocks(html: str | None) -> list[Leaf]:
    """The text blocks of a page in order; white space inside each is single spaces."""
    parser = _Leaves()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.found


def _described(leaf: Leaf) -> list[str]:
    text, n = leaf.text, len(leaf.text)
    shape = ["always", f"words {min(5, text.count(' ').bit_length())}", f"linked {round(2 * leaf.linked)}"]
    return [*shape, *(["ends a sentence"] if text[-1] in ".!?…。" else []), *(["rights"] if "©" in text[:40] and n < 300 else []), *leaf.ancestors]


@dataclass(frozen=True)
class MainTextModel:
    """Weights of each feature for main text against other text, and of label changes."""

    weights: dict[str, float]
    changes: tuple[tuple[float, float], tuple[float, float]]

    def labels(self, leaves: list[Leaf]) -> list[bool]:
        """The likeliest label sequence (Viterbi)."""
        best, came = (0.0, 0.0), []
        for i, leaf in enumerate(leaves):
            own = sum(self.weights.get(f, 0.0) for f in _described(leaf))
            if i:
                options = [[best[a] + self.changes[a][b] for a in (0, 1)] for b in (0, 1)]
                came.append([int(o[1] > o[0]) for o in options])
                best = (max(options[0]), max(options[1]) + own)
            else:
                best = (0.0, own)
        out = [best[1] > best[0]] if leaves else []
        for step in reversed(came):
            out.append(bool(step[out[-1]]))
        return out[::-1]

    def main_text(self, html: str | None) -> str:
        leaves = leaf_blocks(html)
        return "\n".join(x.text for x, main in zip(leaves, self.labels(leaves), strict=True) if main)


def train(pages: list[tuple[list[Leaf], list[bool]]], steps: int = 300, ridge: float = 0.001) -> MainTextModel:
    """Fit the field to labelled pages by gradient steps on its conditional log-likelihood."""
    names = sorted({f for leaves, _ in pages for leaf in leaves for f in _described(leaf)})
    number = {f: i for i, f in enumerate(names)}
    longest = max(len(leaves) for leaves, _ in pages)
    x = np.zeros((len(pages), longest, len(names)), np.float32)
    y, there = np.zeros((len(pages), longest), int), np.zeros((len(pages), longest), bool)
    for i, (leaves, labels) in enumerate(pages):
        there[i, : len(leaves)] = True
        y[i, : len(leaves)] = labels
        for j, leaf in enumerate(leaves):
            x[i, j, [number[f] for f in _described(leaf)]] = 1
    w, change = np.zeros(len(names)), np.zeros((2, 2))
    speed = [np.zeros(len(names)), np.zeros((2, 2))]
    pairs = there[:, 1:]
    seen = np.array([[((y[:, :-1] == a) & (y[:, 1:] == b) & pairs).sum() for b in (0, 1)] for a in (0, 1)])
    for _ in range(steps):
        own = np.stack([np.zeros(x.shape[:2]), x @ w], -1) * there[..., None]
        forward, back = np.zeros_like(own), np.zeros_like(own)
        forward[:, 0] = own[:, 0]
        for j in range(1, longest):
            step = np.logaddexp(forward[:, j - 1, :1] + change[0], forward[:, j - 1, 1:] + change[1]) + own[:, j]
            forward[:, j] = np.where(there[:, j, None], step, forward[:, j - 1])
        for j in range(longest - 2, -1, -1):
            after = own[:, j + 1] + back[:, j + 1]
            step = np.logaddexp(change[:, 0] + after[:, :1], change[:, 1] + after[:, 1:])
            back[:, j] = np.where(there[:, j + 1, None], step, 0)
        total = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])
        main = np.exp(forward[..., 1] + back[..., 1] - total[:, None]) * there
        both = np.exp(forward[:, :-1, :, None] + change + (own + back)[:, 1:, None, :] - total[:, None, None, None]) * pairs[..., None, None]
        slopes = (np.tensordot((y - main) * there, x, 2) / len(pages) - ridge * w, (seen - both.sum((0, 1))) / len(pages) - ridge * change)
        for k, value in enumerate((w, change)):
            speed[k] = 0.9 * speed[k] + 0.2 * slopes[k]
            value += speed[k]
    return MainTextModel({f: float(v) for f, v in zip(names, w, strict=True)}, tuple(tuple(map(float, r)) for r in change))


def with_main_text(pages: DataFrame, model: MainTextModel) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of each row; blocks are joined by a newline.

    A null or empty page, or one without main text, has an empty text. Broken markup is read
    as far as it goes; repeated rows are each returned.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts = [model.main_text(h) for h in part.column(2).to_pylist()]
                yield pa.record_batch([part.column(0).cast(pa.int64()), part.column(1).cast(pa.string()), pa.array(texts, pa.string()),
                                       pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return in_small_batches(pages).select("page_id", F.col("url"), "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
