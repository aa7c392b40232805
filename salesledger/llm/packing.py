"""Packing documents into training sequences of a fixed number of tokens.

How documents share sequences depends only on how many there are of each length. So the
histogram of lengths (at most one count for each length up to the capacity) goes to the
driver, whatever the size of the corpus. There, patterns of up to four lengths that fill a
sequence are enumerated, non-negative least squares fits how often to repeat each so that
the histogram is used up, and what rounding leaves is packed longest first, each time with
the longest that still fits. Spark then gives the n-th document of a length the n-th place
that the plan has for it.
"""

from __future__ import annotations

import os
import string
import zlib
from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesledger.llm.storage import in_small_batches, settled

CACHED_WORDS = 1_500_000  # words, and parts of words, whose ids a task remembers
_ENDINGS = ".,!?;:"


class WordEncoder:
    """Ids of whole texts from a BPE tokenizer that never joins words across white space.

    Each distinct word is normalised and split once, and each distinct part merged once;
    all else is looked up.
    """

    def __init__(self, tokenizer: str):
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        sample = [string.ascii_letters, _ENDINGS]
        self._letters_stand_apart = [p for p, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str("".join(sample))] == sample
        self._written: dict[str, str] = {}
        self._words: dict[bytes, bytes] = {}
        self._parts: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        ids = self._parts.get(part)
        if ids is None:
            ids = self._parts[part] = array("I", [t.id for t in self._tokenizer.model.tokenize(part)]).tobytes()
        return ids

    def _letter(self, letter: str) -> str:
        """A letter as the model's vocabulary writes it."""
        found = self._written.get(letter)
        if found is None:
            found = self._written[letter] = "".join(p for p, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(letter))
        return found

    def _learn(self, words: list[bytes]) -> None:
        if len(self._words) > CACHED_WORDS:
            self._words = {}
        if len(self._parts) > CACHED_WORDS:
            self._parts = {}
        own = self._tokenizer
        plain_words = []
        for key in words:
            word = key.decode()
            if word.split() == [word] and not any(s in word for s in self._special):
                plain_words.append(key)
            else:  # special tokens, or white space of another kind, at which the tokenizer divides a word
                self._words[key] = array("I", own.encode(word, add_special_tokens=False).ids).tobytes()
        for first in range(0, len(plain_words), 64):
            keys = plain_words[first : first + 64]
            plain = own.normalizer.normalize_str(" ".join(k.decode() for k in keys)).split(" ")
            rest = []
            for key, word in zip(keys, plain, strict=True):
                letters = word.rstrip(_ENDINGS)
                if self._letters_stand_apart and letters.isalpha():
                    ending = word[len(letters) :]
                    self._words[key] = self._part(letters if letters.isascii() else "".join(map(self._letter, letters))) + (
                        self._part(ending) if ending else b"")
                else:
                    rest.append((key, word))
            if not rest:
                continue
            found: list[list[bytes]] = [[] for _ in rest]
            ends = list(accumulate(len(w) + 1 for _, w in rest))
            at = 0
            for part, (start, _) in own.pre_tokenizer.pre_tokenize_str(" ".join(w for _, w in rest)):
                while start >= ends[at]:
                    at += 1
                found[at].append(self._part(part))
            self._words.update(zip((k for k, _ in rest), map(b"".join, found), strict=True))

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        words = (text or "").encode().split()
        new = [w for w in set(words) if w not in self._words]
        if new:
            self._learn(new)
        try:
            return b"".join(map(self._words.__getitem__, words))
        except KeyError:  # forgotten just now
            self._learn(list(set(words).difference(self._words)))
            return b"".join(map(self._words.__getitem__, words))


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's text (default: ``word_bpe_49k.json`` in the folder TOKENIZER_DIR)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Each document's ids and the end id, cut into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``, and ``ids`` if asked.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer)
        end = array("I", [end_id]).tobytes()
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                rows = []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    ids = encoder.encode(text) + end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[at : at + 4 * capacity]
                        row = (doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own))
                        rows.append((*row, np.frombuffer(own, "<u4").astype(np.int32)) if with_ids else row)
                if rows:
                    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=False)], names=names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    names = [c.split()[0] for c in schema.split(", ")]
    return in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def _patterns(lengths: np.ndarray, counts: np.ndarray, capacity: int, most: int = 40_000) -> np.ndarray:
    """Up to four lengths that fill a sequence exactly; unused places are 0.

    The last length completes the others. Where there are too many, the commonest lengths
    come first.
    """
    there = np.zeros(capacity + 1, bool)
    there[lengths] = True
    found = [np.column_stack([lengths[there[capacity - lengths]], capacity - lengths[there[capacity - lengths]]])]
    common = lengths[np.argsort(-counts, kind="stable")]
    for size, pool in ((3, common[:400]), (4, common[:60])):
        grid = np.stack(np.meshgrid(*[pool] * (size - 1), indexing="ij"), -1).reshape(-1, size - 1)
        rest = capacity - grid.sum(1)
        fits = (rest > 0) & (np.diff(grid, axis=1) <= 0).all(1) & (rest <= grid[:, -1])
        fits[fits] = there[rest[fits]]
        found.append(np.column_stack([grid[fits], rest[fits]]))
    out = np.zeros((sum(map(len, found)), 4), np.int64)
    at = 0
    for x in found:
        x = np.sort(x, axis=1)[:, ::-1]
        out[at : at + len(x), : x.shape[1]] = x
        at += len(x)
    return np.unique(out, axis=0)[:: max(1, -(-len(out) // most))]


def _repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative least squares: how often to use each pattern so that the histogram is used up."""
    n = len(patterns)
    bins = histogram.astype(float)
    bins[0] = 0
    weight = (patterns > 0).astype(float)
    use = np.bincount(patterns.ravel(), weight.ravel(), len(bins))
    step = 1 / (4 * max(use.max(), 1.0))
    x = y = np.zeros(n)
    t = 1.0
    for _ in range(steps):
        gap = np.bincount(patterns.ravel(), (weight * y[:, None]).ravel(), len(bins)) - bins
        new = np.maximum(0, y - step * (gap[patterns] * weight).sum(1))
        t_new = (1 + np.sqrt(1 + 4 * t * t)) / 2
        y = new + (t - 1) / t_new * (new - x)
        x, t = new, t_new
    return x


def plan_sequences(histogram: dict[int, int], capacity: int = 2048) -> list[tuple[tuple[int, ...], int]]:
    """Patterns (lengths in a sequence) with their repeat counts; they use every document once."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    plan = [((capacity,), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    lengths = np.flatnonzero(left)
    if len(lengths):
        patterns = _patterns(lengths, left[lengths], capacity)
        if len(patterns):
            wanted = np.floor(_repeats(patterns, left) + 0.5).astype(np.int64)
            for i in np.argsort(-wanted, kind="stable"):
                if not wanted[i]:
                    break
                members, each = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
                times = min(int(wanted[i]), int((left[members] // each).min()))
                if times:
                    left[members] -= times * each
                    plan.append((tuple(map(int, patterns[i][patterns[i] > 0])), times))
    while len(lengths := np.flatnonzero(left)):
        members: list[int] = []
        room, free = capacity, left.copy()
        while len(fits := lengths[: np.searchsorted(lengths, room, "right")]):
            fits = fits[free[fits] > 0]
            if not len(fits):
                break
            longest = int(fits[-1])
            taken = min(int(free[longest]), room // longest)
            members += [longest] * taken
            free[longest] -= taken
            room -= taken * longest
        used, each = np.unique(members, return_counts=True)
        times = int((left[used] // each).min())
        left[used] -= times * each
        plan.append((tuple(members), times))
    return plan


def _places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """For each length, its runs of places: length, first rank, first sequence, offset; sorted."""
    ranks: dict[int, int] = {}
    rows, sequence = [], 0
    for members, times in plan:
        offset = 0
        for length in members:
            rank = ranks.get(length, 0)
            rows.append((length, rank, sequence, offset))
            ranks[length] = rank + times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def place_pieces(cut: DataFrame, capacity: int = 2048) -> DataFrame:
    """``cut`` (a written table of pieces) with the ``sequence_id`` and ``offset`` of each piece."""
    parts = int(cut.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}
    places = _places(plan_sequences(counts, capacity))

    # A length may hold a large share of all pieces, so each is numbered in parts.
    dealt = cut.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    sizes = dealt.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(F.col("length").alias("_length"), F.col("part").alias("_part"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    own = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = dealt.withColumn("rank", F.row_number().over(own) - 1).join(
        sizes, (F.col("length") == F.col("_length")) & (F.col("part") == F.col("_part"))).withColumn("rank", F.col("rank") + F.col("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (places[:, 0] << 48) + places[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(keys, (length << 48) + rank, "right") - 1
            yield pa.record_batch([*batch.columns[:-1], pa.array(places[at, 2] + rank - places[at, 1]), pa.array(places[at, 3])], names=names)

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    names = [*columns, "sequence_id", "offset"]
    return ranked.select(*columns, "rank").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 2048) -> DataFrame:
    """A place in a training sequence for every document, longer ones cut into pieces.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``. A null or empty text is just the end id. Repeated rows each get a place.
    """
    return place_pieces(settled(pieces(docs, read_tokenizer(tokenizer_path), capacity)), capacity)


def sequence_ids(docs: DataFrame, placed: DataFrame, tokenizer_path: str | None = None, capacity: int = 2048) -> DataFrame:
    """The token ids of each packed sequence: ``sequence_id`` and ``ids``.

    ``placed`` comes from ``pack_documents`` over the same ``docs``, whose ``doc_id`` must be unique.
    """
    own = pieces(docs, read_tokenizer(tokenizer_path), capacity, with_ids=True).select("doc_id", "piece", "ids")
    parts = placed.select("doc_id", "piece", "sequence_id", "offset").join(own, ["doc_id", "piece"])
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return parts.groupBy("sequence_id").agg(F.flatten(F.transform(ordered, lambda p: p["ids"])).alias("ids"))
