"""Quality rules: plain counts, and how much a text resembles trusted text in its n-grams.

Byte n-grams are hashed into a fixed number of bins. Two multinomials over the bins are
counted: one from trusted documents, one from the whole corpus. A document's score is the
mean log-likelihood ratio of its n-grams, so its length does not matter, and one threshold
decides for every document alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.llm.storage import in_small_batches
from salesledger.llm.words import Block, blocks, line_and_word_counts, mixed

BINS = 1 << 13
RULE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _ngram_bins(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin of each n-gram inside a document, and each document's first n-gram."""
    data = block.data.astype(np.uint64)
    n = max(0, len(data) - size + 1)
    joined = np.zeros(n, np.uint64)
    for i in range(size):
        joined = joined << np.uint64(8) | data[i : i + n]
    crossing = np.zeros(n + size, bool)
    for i in range(1, size):
        crossing[np.maximum(block.bounds[1:-1] - i, 0)] = True
    inside = np.flatnonzero(~crossing[:n])
    bins = (mixed(joined[inside]) % np.uint64(BINS)).astype(np.int64)
    return bins, np.searchsorted(inside, block.bounds)


def ngram_ratios(docs: DataFrame, trusted: DataFrame, size: int = 3) -> np.ndarray:
    """Log of each bin's share in trusted text over its share in all text, both smoothed by one."""
    # A merge join at every size: however many documents are trusted, no table of them goes to every task.
    known = trusted.select(F.col("doc_id").alias("_id")).distinct().hint("merge")
    marked = in_small_batches(docs).select("doc_id", "text").join(known, F.col("doc_id") == F.col("_id"), "left").select(
        F.col("_id").isNotNull().alias("trusted"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BINS), np.int64)
        for batch in batches:
            good = batch.column(0).to_numpy(zero_copy_only=False)
            for block in blocks(batch.column(1)):
                bins, splits = _ngram_bins(block, size)
                of_good = np.repeat(good[block.first : block.first + len(block)], np.diff(splits))
                total[0] += np.bincount(bins, minlength=BINS)
                total[1] += np.bincount(bins[of_good], minlength=BINS)
        used = np.flatnonzero(total[0])
        yield pa.record_batch([pa.array(used.astype(np.int32)), pa.array(total[0][used]), pa.array(total[1][used])], names=["bin", "n", "m"])

    counts = np.ones((2, BINS))
    for r in marked.mapInArrow(run, "bin int, n long, m long").groupBy("bin").agg(F.sum("n"), F.sum("m")).collect():
        counts[:, r[0]] += r[1:]
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def apply_rules(docs: DataFrame, trusted: DataFrame, threshold: float = -0.3, size: int = 3) -> DataFrame:
    """The counts of each document, ``base_failed``, ``score`` and ``kept``.

    ``base_failed``: under 50 words, or over half of the words in repeated three-word runs.
    ``kept``: not failed, and ``score`` is at least ``threshold``. ``trusted`` has the
    ``doc_id`` of trusted documents; without any, scores are near zero. A null text is
    empty and fails. Repeated rows are judged alike.
    """
    ratios = ngram_ratios(docs, trusted, size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                counts = line_and_word_counts(block)
                bins, splits = _ngram_bins(block, size)
                sums = np.r_[0.0, np.cumsum(ratios[bins])]
                score = (sums[splits[1:]] - sums[splits[:-1]]) / np.maximum(np.diff(splits), 1)
                failed = (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])
                yield pa.record_batch(
                    [batch.column(0).slice(block.first, len(block)).cast(pa.int64()), *[pa.array(counts[c], pa.int64()) for c in RULE_COLUMNS],
                     pa.array(failed), pa.array(~failed & (score >= threshold)), pa.array(score)], names=names)

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in RULE_COLUMNS) + ", base_failed boolean, kept boolean, score double"
    names = [c.split()[0] for c in schema.split(", ")]
    return docs.select("doc_id", "text").mapInArrow(run, schema)
