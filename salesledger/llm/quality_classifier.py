"""Text quality from trusted positives and unlabelled text (positive-unlabelled learning).

Only documents known to be good are labelled; everything else is a mixture of good and bad.
The classifier is a logistic model over text features. It minimises the unbiased risk
``prior * risk(trusted as good) + risk(all as bad) - prior * risk(trusted as bad)``, whose
last two terms together stand for the bad documents and are kept from going below zero. The
share of good documents (``prior``) is estimated from the data. Spark sums the risk, its
slope and curvature over all rows in each step; only those few numbers reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesledger.llm.storage import in_small_batches, settled
from salesledger.llm.words import Block, blocks, counts_between, line_and_word_counts

FEATURES = ("bias", "few_words", "symbols", "capitals", "marks", "digits", "repeated_words", "much_repeated",
            "repeated_lines", "fresh_words", "long_words", "short_lines")
_RIDGE = 1e-4


def text_features(block: Block) -> np.ndarray:
    """A row of bounded features for each text; they depend on the text alone."""
    n = line_and_word_counts(block)
    words, chars = np.maximum(n["n_words"], 1), np.maximum(n["n_chars"], 1)
    share = lambda flags: counts_between(flags, block.bounds) / chars
    data = block.data
    hashes = block.word_hashes()
    same = np.zeros(len(hashes), bool)
    same[1:] = hashes[1:] == hashes[:-1]
    lines = 1 + counts_between(data == 10, block.bounds)
    full = lambda x, at: np.minimum(x / at, 1.0)
    return np.column_stack([
        np.ones(len(block)),
        full(1 / words, 0.2),
        full(n["n_symbols"] / chars, 0.03),
        full(share((data >= 65) & (data <= 90)), 0.3),
        full(share(data == 33), 0.02),
        full(share((data >= 48) & (data <= 57)), 0.1),
        n["n_repeat_words"] / words,
        full(np.maximum(n["n_repeat_words"] / words - 0.3, 0), 0.2),
        full(n["n_dup_lines"] / lines, 0.5),
        full(counts_between(same, block.splits) / words, 0.1),
        full(n["word_chars"] / words, 20),
        full(lines / words, 0.5),
    ])


def with_features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``features`` of each row; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([text_features(b) for b in blocks(batch.column(1))] or [np.zeros((0, len(FEATURES)))])
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, found.size + 1, len(FEATURES), dtype=np.int32)), pa.array(found.ravel()))
            yield pa.record_batch([batch.column(0).cast(pa.int64()), lists], names=["doc_id", "features"])

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, features array<double>")


@dataclass(frozen=True)
class QualityModel:
    """Weights of the features, and the estimated share of good documents."""

    weights: tuple[float, ...]
    prior: float

    def score(self, features: Column) -> Column:
        """Probability that a document is good."""
        logit = sum((features[i] * w for i, w in enumerate(self.weights)), F.lit(0.0))
        return 1 / (1 + F.exp(-logit))


def _sums(rows: DataFrame, weights: np.ndarray) -> dict[bool, tuple[float, np.ndarray, np.ndarray, np.ndarray, float]]:
    """For trusted and for all rows: count, sums of x, of p*x and of p*(1-p)*x*x, and the risk as bad.

    ``p`` is the model's probability. The sums are over every row and as many for any number of rows.
    """
    d = len(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 2 + 2 * d + d * d))
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column(0).flatten().to_numpy().reshape(-1, d)
            trusted = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for k, part in enumerate((x, x[trusted])):
                g = part @ weights
                p = 1 / (1 + np.exp(-g))
                total[k] += np.r_[len(part), np.logaddexp(0, g).sum(), part.sum(0), p @ part, ((part * (p * (1 - p))[:, None]).T @ part).ravel()]
        yield pa.record_batch([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], names=["k", "value"])

    found = rows.select("features", "trusted").mapInArrow(run, "k int, value double").groupBy("k").agg(F.sum("value").alias("value"))
    flat = np.zeros(2 * (2 + 2 * d + d * d))
    for r in found.collect():
        flat[r.k] = r.value
    out = {}
    for trusted, t in zip((False, True), flat.reshape(2, -1), strict=True):
        out[trusted] = (t[0], t[2 : 2 + d], t[2 + d : 2 + 2 * d], t[2 + 2 * d :].reshape(d, d), t[1])
    return out


def _fitted(rows: DataFrame, prior: float | None, steps: int) -> np.ndarray:
    """Newton steps on the risk for ``prior``, or (None) on telling trusted rows from all rows."""
    w = step = np.zeros(len(FEATURES))
    best = np.inf
    for _ in range(steps):
        s = _sums(rows, w)
        (n, _, px, pxx, bad), (m, tx, tpx, tpxx, tbad) = s[False], s[True]
        if prior is None:
            risk = bad / n + (tbad - tx @ w) / m
            slope, curve = px / n + (tpx - tx) / m, pxx / n + tpxx / m
            negative = 0.0
        else:
            negative = bad / n - prior * tbad / m
            risk = bad / n - prior * (tx @ w) / m
            slope, curve = px / n - prior * tx / m, pxx / n
        risk += _RIDGE * (w @ w) / 2
        if negative < 0 or risk > best + 1e-9:  # past the point where the bad documents' risk is used up
            step = step / 2
            w = w - step
            continue
        if best - risk < 1e-6:
            break
        best = risk
        step = -np.linalg.solve(curve + _RIDGE * np.eye(len(w)), slope + _RIDGE * w)
        step *= min(1.0, 8 / max(np.abs(step).max(), 1e-9))
        w = w + step
    return w


def _good_share(rows: DataFrame, weights: np.ndarray, least_mass: float = 0.3) -> float:
    """Share of good documents: the least ratio of all to trusted rows above any score.

    Where only good documents score, that ratio is their share. ``least_mass`` keeps out
    scores that few trusted rows reach.
    """
    score = QualityModel(tuple(weights), 1.0).score(F.col("features"))
    bins = rows.groupBy(F.floor(score * 1000).alias("bin")).agg(
        F.count("*").alias("n"), F.count_if("trusted").alias("m")).orderBy(F.desc("bin")).collect()
    n, m = (np.cumsum([r[k] for r in bins]) for k in ("n", "m"))
    wide = m >= least_mass * m[-1]
    return float(np.clip(((n / n[-1]) / np.maximum(m / m[-1], 1e-9))[wide].min(), 0.05, 0.99))


def fit(rows: DataFrame, steps: int = 15) -> QualityModel:
    """A model from ``features`` and ``trusted`` (known to be good; null or false: unlabelled).

    Without any trusted row every document scores one half.
    """
    rows = rows.select("features", F.coalesce("trusted", F.lit(False)).alias("trusted"))
    if rows.where("trusted").limit(1).count() == 0:
        return QualityModel((0.0,) * len(FEATURES), 0.5)
    prior = _good_share(rows, _fitted(rows, None, 6))
    return QualityModel(tuple(map(float, _fitted(rows, prior, steps))), prior)


def score_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from one half) of each row.

    ``trusted`` holds the ``doc_id`` of documents known to be good. Null and empty texts
    are scored as texts without words. Repeated rows score alike.
    """
    found = settled(with_features(docs))
    known = trusted.select(F.col("doc_id").alias("_id")).distinct().withColumn("trusted", F.lit(True))
    model = fit(settled(found.join(known, F.col("doc_id") == F.col("_id"), "left").select("features", "trusted")))
    score = model.score(F.col("features"))
    return found.select("doc_id", score.alias("score"), F.when(score >= 0.5, 1).otherwise(0).alias("predicted"))


def held_out(doc_id: Column) -> Column:
    """The third of the documents whose labels are kept for measuring."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of all documents, learnt from the good labels outside the held-out third."""
    trusted = labels.where(~held_out(F.col("doc_id")) & (F.col("quality") == 1))
    scored = score_documents(docs, trusted)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
