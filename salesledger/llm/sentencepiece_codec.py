"""Encoding and decoding with SentencePiece models, many words at a time.

Words of equal length advance together, as rows of one array. The hash of any substring
comes from running sums and is looked up among the sorted hashes of the pieces. For a
unigram model the best score up to each character is a vectorised maximum with a stored
backpointer (Viterbi). A BPE model defines its ids by merges instead: each step joins, in
every row, the adjacent pair that makes the best piece, leftmost first.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from salesledger.llm.storage import in_small_batches
from salesledger.llm.words import BASE, mixed

CACHED_WORDS = 1_000_000
SPACE = "▁"
_UNKNOWN_PENALTY = 10.0


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(n, base, np.uint64)
        steps[:1] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


class Codec:
    """A model's pieces, ready for lookup. ``model`` holds the bytes of a ``.model`` file."""

    def __init__(self, model: bytes):
        given = SentencePieceProcessor(model_proto=model)
        ids = range(given.get_piece_size())
        self.pieces = [given.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (given.is_control(i) or given.is_unknown(i) or given.is_byte(i) or given.is_unused(i))]
        self._scores = np.array([given.get_score(i) for i in ids] + [-np.inf])
        # Merge order is written as scores that fall by one; a unigram model has log-probabilities.
        self.by_merges = bool(np.median(np.diff(self._scores[plain])) == -1)
        self._bytes = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if given.is_byte(i)}
        self._unknown = given.unk_id()
        groups = defaultdict(list)
        for i in plain:
            groups[len(self.pieces[i])].append(i)
        keys, numbers = [], []
        for n, own in groups.items():
            sums, power = self._sums(self._rows([self.pieces[i] for i in own], n))
            keys.append(self._keys(sums, power, np.zeros((len(own), 1), int), np.full((len(own), 1), n))[:, 0])
            numbers += own
        order = np.argsort(keys := np.concatenate(keys))
        self._sorted, self._ids = keys[order], np.array(numbers)[order]
        self._longest = max(groups)
        used = set("".join(self.pieces[i] for i in plain))
        alone = "".join(c for c in "\n\t\r" if c not in used)
        if any(SPACE in self.pieces[i].lstrip(SPACE) for i in plain):
            self._split = re.compile(".+", re.DOTALL)
        else:
            self._split = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + (f"|[{alone}]" if alone else ""))
        self._known: dict[str, bytes] = {}
        self._out = [bytes([int(p[3:5], 16)]) if given.is_byte(i) else b"" if given.is_control(i) else " ⁇ ".encode() if given.is_unknown(i)
                     else p.replace(SPACE, " ").encode() for i, p in enumerate(self.pieces)]

    @staticmethod
    def _rows(words: list[str], n: int) -> np.ndarray:
        return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), n)

    @staticmethod
    def _sums(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        power, inverse = _powers(rows.shape[1] + 1)
        sums = np.zeros((len(rows), rows.shape[1] + 1), np.uint64)
        np.cumsum((rows.astype(np.uint64) + np.uint64(1)) * inverse[:-1], axis=1, out=sums[:, 1:])
        return sums, power

    @staticmethod
    def _keys(sums: np.ndarray, power: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the substrings from ``starts`` to ``ends`` in each row."""
        row = np.arange(len(sums))[:, None]
        return mixed((sums[row, ends] - sums[row, starts]) * power[starts] + (ends - starts).astype(np.uint64))

    def _found(self, sums: np.ndarray, power: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The piece that each substring is, or -1."""
        keys = self._keys(sums, power, starts, ends)
        at = np.minimum(np.searchsorted(self._sorted, keys), len(self._sorted) - 1)
        return np.where(self._sorted[at] == keys, self._ids[at], -1)

    def _cuts_by_merges(self, sums: np.ndarray, power: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows and their piece boundaries. All rows still merging have equally many parts."""
        rows = np.arange(len(sums))
        cuts = np.tile(np.arange(n + 1), (len(rows), 1))
        score = self._scores[self._found(sums, power, cuts[:, :-2], cuts[:, 2:])]
        while len(rows):
            best = score.argmax(1) if score.shape[1] else np.zeros(len(rows), int)
            going = score[np.arange(len(rows)), best] > -np.inf if score.shape[1] else np.zeros(len(rows), bool)
            yield rows[~going], cuts[~going]
            rows, cuts, score, best, sums = rows[going], cuts[going], score[going], best[going], sums[going]
            if not len(rows):
                return
            k = cuts.shape[1]
            cuts = cuts[np.arange(k) != best[:, None] + 1].reshape(len(rows), k - 1)
            score = score[np.arange(k - 2) != best[:, None]].reshape(len(rows), k - 3)
            if k > 3:  # only the pairs beside the new part change
                every = np.arange(len(rows))
                for pair in (np.maximum(best - 1, 0), np.minimum(best, k - 4)):
                    ends = cuts[every, pair], cuts[every, pair + 2]
                    score[every, pair] = self._scores[self._found(sums, power, ends[0][:, None], ends[1][:, None])[:, 0]]

    def _cuts_by_score(self, sums: np.ndarray, power: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows and the piece boundaries of their best segmentation."""
        m = len(sums)
        lowest = self._scores[np.isfinite(self._scores)].min() - _UNKNOWN_PENALTY
        best, back = np.full((m, n + 1), -np.inf), np.zeros((m, n + 1), int)
        best[:, 0] = 0
        for end in range(1, n + 1):
            starts = np.tile(np.arange(max(0, end - self._longest), end), (m, 1))
            own = self._scores[self._found(sums, power, starts, np.full_like(starts, end))]
            own[:, -1] = np.where(own[:, -1] == -np.inf, lowest, own[:, -1])  # a single unknown character
            total = best[:, starts[0]] + own
            at = total.argmax(1)
            best[:, end], back[:, end] = total[np.arange(m), at], starts[0][at]
        for row in range(m):
            cuts = [n]
            while cuts[-1]:
                cuts.append(back[row, cuts[-1]])
            yield np.array([row]), np.array([cuts[::-1]])

    def _learn(self, words: list[str]) -> None:
        by_length = defaultdict(list)
        for w in words:
            by_length[len(w)].append(w)
        for n, own in by_length.items():
            for first in range(0, len(own), step := max(1, 200_000 // n)):
                some = own[first : first + step]
                sums, power = self._sums(self._rows(some, n))
                for rows, cuts in (self._cuts_by_merges if self.by_merges else self._cuts_by_score)(sums, power, n):
                    if len(rows):
                        ids = self._found(sums[rows], power, cuts[:, :-1], cuts[:, 1:])
                        flat = ids.astype("<u4").tobytes()
                        size, whole = 4 * ids.shape[1], (ids >= 0).all(1)
                        for i, row in enumerate(rows):
                            self._known[some[row]] = flat[i * size : (i + 1) * size] if whole[i] else self._spelled(some[row], ids[i], cuts[i])

    def _spelled(self, word: str, ids: np.ndarray, cuts: np.ndarray) -> bytes:
        """Ids with characters that no piece has written as bytes, or as unknown."""
        out: list[int] = []
        for i, start, end in zip(ids.tolist(), cuts[:-1], cuts[1:], strict=True):
            out += [i] if i >= 0 else [self._bytes[b] for b in word[start:end].encode()] if self._bytes else [self._unknown]
        return array("I", out).tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers. Spaces are kept as they are."""
        split = [self._split.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self._known) > CACHED_WORDS:
            self._known = {}
        self._learn(list(set().union(*split).difference(self._known)))
        return [b"".join(map(self._known.__getitem__, words)) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self._out.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes (default: ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` (the text that the ids give back) of each row.

    Null and empty texts have no ids and decode to an empty text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(model)
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                found = [np.frombuffer(x, "<u4").astype(np.int32) for x in codec.encode(part.column(1).to_pylist())]
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                yield pa.record_batch([part.column(0).cast(pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found))),
                                       pa.array([codec.decode(x) for x in found], pa.string())], names=["doc_id", "ids", "decoded"])

    return in_small_batches(docs).select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def encoding_report(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``n_ids``, ``ids`` and ``decoded_sha256``, a digest of the decoded text."""
    return encode_documents(docs, model).select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids",
                                                F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
