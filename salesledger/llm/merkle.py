"""Document fingerprints that show equality at the root and place edits in the branches.

A text is a tree: phrases make paragraphs (lines), paragraphs make sections, sections make
the document. Where phrases and sections end depends only on the words there, so an edit
changes its own branch and leaves the others. Each node's hash covers its children's.

A fingerprint is the root (32 hex digits), a colon, and the leaves in order, 8 hex digits
each. The last two bits of a leaf say what it ends: 0 a phrase, 1 a paragraph, 2 a section.
"""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.llm.storage import in_small_batches
from salesledger.llm.words import BASE, WINDOW_BASE, blocks, range_hashes

PHRASE_WORDS, SECTION_PARAGRAPHS = 4, 8  # mean sizes


def fingerprint_texts(texts: pa.Array) -> list[str]:
    """The fingerprint of each text; null counts as empty."""
    out = []
    for block in blocks(texts):
        words = block.word_hashes()
        line_end = np.zeros(len(block.data) + 1, bool)
        line_end[np.flatnonzero(block.data == 10) + 1] = True
        line_end[block.bounds] = True
        # A leaf runs from one cut to the next and keeps its white space: the leaves are the text.
        phrase_end = np.r_[block.starts, len(block.data)][1:][words % np.uint64(PHRASE_WORDS) == 0]
        cuts = np.union1d(phrase_end, np.flatnonzero(line_end))
        leaf = range_hashes(block.data.astype(np.uint64) + np.uint64(1), cuts[:-1], cuts[1:], BASE)
        ends_line = line_end[cuts[1:]]
        last = np.flatnonzero(ends_line) + 1
        paragraph = range_hashes(leaf, np.r_[0, last[:-1]].astype(np.int64), last, WINDOW_BASE) if len(last) else leaf
        level = ends_line.astype(np.uint64)
        section_end = (paragraph % np.uint64(SECTION_PARAGRAPHS) == 0) | np.isin(cuts[last], block.bounds)
        level[last[section_end] - 1] = 2
        ends = np.r_[0, last[section_end]]
        section = range_hashes(leaf, ends[:-1], ends[1:], BASE) if len(last) else leaf
        marks = ((leaf >> np.uint64(32)) & np.uint64(0xFFFFFFFC) | level).astype(">u4")
        leaf_splits, section_splits = np.searchsorted(cuts[1:], block.bounds, "right"), np.searchsorted(cuts[ends[1:]], block.bounds, "right")
        for i in range(len(block)):
            own = section[section_splits[i] : section_splits[i + 1]]
            root = hashlib.blake2b(own.tobytes(), digest_size=16).hexdigest()
            out.append(f"{root}:{marks[leaf_splits[i] : leaf_splits[i + 1]].tobytes().hex()}")
    return out


def _leaves(fingerprint: str) -> list[str]:
    at = fingerprint.index(":") + 1
    return [fingerprint[i : i + 8] for i in range(at, len(fingerprint), 8)]


def likeness(a: str, b: str) -> float:
    """Share of leaves that two fingerprints have in common, 0 to 1; equal roots give 1."""
    if a[:32] == b[:32]:
        return 1.0
    x, y = _leaves(a), _leaves(b)
    return 2 * sum((Counter(x) & Counter(y)).values()) / (len(x) + len(y)) if x and y else 0.0


def changed_paragraphs(a: str, b: str) -> list[int]:
    """Places (from 0) of the paragraphs of ``a`` that ``b`` does not have."""
    def paragraphs(fingerprint: str) -> list[tuple[str, ...]]:
        out, own = [], []
        for leaf in _leaves(fingerprint):
            own.append(leaf[:7] + "048c"[int(leaf[7], 16) // 4])  # without what the leaf ends
            if int(leaf[7], 16) % 4:
                out.append(tuple(own))
                own = []
        return out

    if a[:32] == b[:32]:
        return []
    there = set(paragraphs(b))
    return [i for i, p in enumerate(paragraphs(a)) if p not in there]


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of each row. Null and empty texts share one fingerprint."""
    def run(batches):
        for batch in batches:
            yield pa.record_batch([batch.column(0).cast(pa.int64()), pa.array(fingerprint_texts(batch.column(1)), pa.string())], names=["doc_id", "fingerprint"])

    return in_small_batches(docs).select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint string")


def _compared(table: pa.Table) -> pa.Table:
    """One range of documents, largest id first, each against its edited text and the next document."""
    order = np.argsort(-table["place"].to_numpy(), kind="stable")
    table = table.take(pa.array(order)).combine_chunks()
    ids, own_row, texts = table["doc_id"].to_pylist(), table["own"].to_pylist(), [t or "" for t in table["text"].to_pylist()]
    edited = []
    for text, following in zip(texts, texts[1:], strict=False):
        part = len(text) // 3
        edited.append(text[: len(text) - part] + following[:part])
    own = fingerprint_texts(pa.array(texts, pa.string()))
    new = fingerprint_texts(pa.array(edited, pa.string()))
    rows = [(ids[i], len(texts[i]), hashlib.sha256(edited[i].encode()).hexdigest(), own[i], new[i], likeness(own[i], new[i]), likeness(own[i], own[i + 1]))
            for i in range(len(edited)) if own_row[i]]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)


def edit_report(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """How fingerprints tell an edited text from another document.

    The edited text ends in the beginning of the next document (by falling ``doc_id``; the
    largest follows the smallest) in place of its own last third. Documents are dealt into
    ``ranges`` of neighbouring ids (default: four for each shuffle partition), and the first
    of each range is also sent to the range before it. ``doc_id`` must be filled and unique.
    """
    ranges = ranges or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*[F.lit(i / ranges) for i in range(1, ranges)]) if ranges > 1 else F.array(F.lit(1.0))
    splits = sorted(set(docs.agg(F.percentile_approx("doc_id", shares, 10_000)).first()[0] or []))
    number = F.array_size(F.filter(F.lit(splits), lambda s: s < F.col("doc_id"))) if splits else F.lit(0)
    keyed = docs.select("doc_id", number.alias("range"))
    tops = sorted((r["range"], r["top"]) for r in keyed.groupBy("range").agg(F.max("doc_id").alias("top")).collect())
    # The largest id of a range comes next after the smallest one of the range above.
    above = {top: tops[(i + 1) % len(tops)][0] for i, (_, top) in enumerate(tops)}
    own = F.struct(number.alias("range"), F.col("doc_id").alias("place"), F.lit(True).alias("own"))
    least = F.lit(-(1 << 62)).cast("long")
    also = F.create_map(*[F.lit(x) for pair in above.items() for x in pair])[F.col("doc_id")] if above else F.lit(None).cast("int")
    copy = F.struct(also.alias("range"), least.alias("place"), F.lit(False).alias("own"))
    sent = in_small_batches(docs).select("doc_id", "text", F.explode(F.when(also.isNull(), F.array(own)).otherwise(F.array(own, copy))).alias("to"))
    return sent.select("doc_id", "text", "to.*").groupBy("range").applyInArrow(
        _compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
