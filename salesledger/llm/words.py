"""Words of many documents at once, as numpy arrays over an Arrow text column.

A word is a run of characters other than space, tab, newline, vertical tab, form feed and
carriage return. Everything here works on whole blocks of documents: bytes are compared
and hashed in bulk, never one word at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 17  # text handled at once, small enough for the cache; a longer document is a block of its own
BASE, WINDOW_BASE = 0x9E3779B97F4A7C15, 0xD1B54A32D192ED03

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


@lru_cache(maxsize=8)
def _powers(base: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2**bits powers of ``base`` and of its inverse, modulo 2**64."""
    out = []
    for b in (base, pow(base, -1, 1 << 64)):
        steps = np.full(1 << bits, b, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial (Rabin-Karp) hash of each ``values[start:end]``, from one running sum."""
    power, inverse = _powers(base, max(12, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * inverse[: len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * power[starts] + (ends - starts).astype(np.uint64))


def counts_between(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between each two neighbouring bounds."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys equal an earlier one, and which equal any other one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    return later, shared


@dataclass
class Block:
    """Some neighbouring rows of a text column. Null texts count as empty."""

    first: int  # the first row's place in the batch
    data: np.ndarray  # UTF-8 bytes of all texts
    bounds: np.ndarray  # where each text starts, and the end of the last
    starts: np.ndarray  # where each word starts and ends in data
    ends: np.ndarray
    splits: np.ndarray  # each text's first word, and the number of words

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.splits)

    def rows_of(self, splits: np.ndarray) -> np.ndarray:
        """The row of each element that ``splits`` divides among the rows."""
        return np.repeat(np.arange(len(self)), np.diff(splits))

    def word_hashes(self) -> np.ndarray:
        return range_hashes(self.data.astype(np.uint64) + np.uint64(1), self.starts, self.ends, BASE)

    def windows(self, size: int, words: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, first word and row of every run of ``size`` words inside one document."""
        words = self.word_hashes() if words is None else words
        left = np.repeat(self.splits[1:], self.n_words) - np.arange(len(words))
        at = np.flatnonzero(left >= size)
        return range_hashes(words, at, at + size, WINDOW_BASE), at, self.rows_of(self.splits)[at]

    def text_words(self, row: int) -> list[bytes]:
        return self.data[self.bounds[row] : self.bounds[row + 1]].tobytes().split()


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """``column`` in blocks of about ``limit`` bytes."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    everything = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        text, bounds = everything[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        inside = np.zeros(len(text) + 1, bool)
        inside[:-1] = ~_SPACE[text]
        edge = np.zeros(len(text) + 1, bool)
        edge[bounds] = True
        before = np.zeros(len(text) + 1, bool)
        before[1:] = inside[:-1]
        starts = np.flatnonzero(inside & (~before | edge))
        ends = np.flatnonzero(before & (~inside | edge))
        yield Block(first, text, bounds, starts, ends, np.searchsorted(starts, bounds))
        first = last


SYMBOLS = b"#*$%&|<>"


def line_and_word_counts(block: Block) -> dict[str, np.ndarray]:
    """Per document: characters, characters in words, symbols, repeated lines and repeated words.

    ``n_dup_lines`` counts lines with a word that equal an earlier line; ``n_repeat_words``
    counts words inside three-word runs that the document holds at least twice.
    """
    character = (block.data & 0xC0) != 0x80
    chars = counts_between(character, block.bounds)
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True

    breaks = np.union1d(np.flatnonzero(block.data == 10) + 1, block.bounds)
    starts, ends = breaks[:-1], breaks[1:]
    ends = ends - (block.data[ends - 1] == 10)
    filled = np.searchsorted(block.starts, ends) > np.searchsorted(block.starts, starts)
    starts, ends = starts[filled], ends[filled]
    line_splits = np.searchsorted(starts, block.bounds)
    rows = block.rows_of(line_splits)
    values = block.data.astype(np.uint64) + np.uint64(1)
    later, _ = repeated(mixed(range_hashes(values, starts, ends, BASE) + rows.astype(np.uint64)))

    words = range_hashes(values, block.starts, block.ends, BASE)
    keys, at, row = block.windows(3, words)
    _, shared = repeated(mixed(keys + row.astype(np.uint64)))
    covered = np.zeros(len(words), bool)
    for step in range(3):
        covered[at[shared] + step] = True
    return {
        "n_chars": chars,
        "n_words": block.n_words,
        "word_chars": chars - counts_between(_SPACE[block.data], block.bounds),
        "n_symbols": counts_between(symbol[block.data], block.bounds),
        "n_dup_lines": counts_between(later, line_splits),
        "n_repeat_words": counts_between(covered, block.splits),
    }
