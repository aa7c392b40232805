"""Removal of passages that an earlier document already holds.

Every run of ``window`` words is hashed (Rabin-Karp, 64 bits) and the hashes are counted
across documents. A word goes if it lies in a run whose words also start in a document
with a smaller ``doc_id``; overlapping runs so merge into the longest removable passages.
Two different runs share a hash with a chance of 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.llm.storage import in_small_batches
from salesledger.llm.words import blocks, mixed

PART_BYTES = 1 << 24  # text whose word runs make one group, about 25 MB of hashes
BATCH_WINDOWS = 1 << 19  # runs gathered before a task sends them on
_SENT = "part int, known boolean, docs array<long>, sizes array<int>, hashes array<long>"
_LISTS = pa.schema([("part", pa.int32()), ("known", pa.bool_()), ("docs", pa.list_(pa.int64())),
                    ("sizes", pa.list_(pa.int32())), ("hashes", pa.list_(pa.int64()))])


def _first_holders(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort order by hash and document, and for each sorted place the smallest document with its hash."""
    order = np.lexsort((docs, hashes))
    hashes = hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    return order, docs[order][new][np.cumsum(new) - 1]


def _packed(hashes: np.ndarray, docs: np.ndarray, parts: np.ndarray, known: bool) -> pa.RecordBatch:
    """One row for each part: its hashes by document, each document named once."""
    order = np.lexsort((docs, parts))
    hashes, docs, parts = hashes[order], docs[order], parts[order]
    new_part = np.flatnonzero(np.r_[True, parts[1:] != parts[:-1]]) if len(parts) else np.zeros(0, int)
    new_doc = np.flatnonzero(np.r_[True, (parts[1:] != parts[:-1]) | (docs[1:] != docs[:-1])]) if len(parts) else new_part
    cuts = pa.array(np.r_[np.searchsorted(new_doc, new_part), len(new_doc)].astype(np.int32))
    return pa.record_batch([
        pa.array(parts[new_part].astype(np.int32)), pa.array(np.full(len(new_part), known)),
        pa.ListArray.from_arrays(cuts, pa.array(docs[new_doc])),
        pa.ListArray.from_arrays(cuts, pa.array(np.diff(np.r_[new_doc, len(docs)]).astype(np.int32))),
        pa.ListArray.from_arrays(pa.array(np.r_[new_part, len(docs)].astype(np.int32)), pa.array(hashes.view(np.int64))),
    ], schema=_LISTS)


def _sender(window: int, parts: int):
    def send(hashes: np.ndarray, docs: np.ndarray) -> Iterator[pa.RecordBatch]:
        order, holder = _first_holders(hashes, docs)
        hashes, docs = hashes[order], docs[order]
        again = np.r_[False, (hashes[1:] == hashes[:-1]) & (docs[1:] == docs[:-1])]
        # A run that a smaller document of this batch holds is settled here; the others are looked up.
        for known, some in ((False, ~again & (docs == holder)), (True, ~again & (docs != holder))):
            spread = mixed(docs[some].view(np.uint64)) if known else hashes[some]
            yield _packed(hashes[some], docs[some], spread % np.uint64(parts), known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for block in blocks(batch.column(1)):
                hashes, _, rows = block.windows(window)
                waiting.append((hashes, ids[block.first + rows]))
                n += len(hashes)
                if n >= BATCH_WINDOWS:
                    yield from send(*map(np.concatenate, zip(*waiting, strict=True)))
                    waiting, n = [], 0
        if n:
            yield from send(*map(np.concatenate, zip(*waiting, strict=True)))

    return run


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and, for each, its document."""
    hashes, docs, sizes = (table[c].combine_chunks().flatten().to_numpy() for c in ("hashes", "docs", "sizes"))
    return hashes, np.repeat(docs, sizes)


def _repeats(parts: int):
    def run(table: pa.Table) -> pa.Table:
        """The runs of one part that a smaller document holds too, packed by groups of documents."""
        settled = pc.equal(table["known"], True)
        hashes, docs = _unpacked(table.filter(pc.invert(settled)))
        order, holder = _first_holders(hashes, docs)
        later = docs[order] != holder
        known = _unpacked(table.filter(settled))
        hashes, docs = (np.concatenate([x[order][later], y]) for x, y in zip((hashes, docs), known, strict=True))
        return pa.Table.from_batches([_packed(hashes, docs, mixed(docs.view(np.uint64)) % np.uint64(parts), True)])

    return run


def _by_document(table: pa.Table) -> pa.Table:
    hashes, docs = _unpacked(table)
    order = np.argsort(docs, kind="stable")
    hashes, docs = hashes[order], docs[order]
    new = np.flatnonzero(np.r_[True, docs[1:] != docs[:-1]]) if len(docs) else np.zeros(0, int)
    lists = pa.ListArray.from_arrays(pa.array(np.r_[new, len(docs)].astype(np.int32)), pa.array(hashes))
    return pa.table({"doc_id": pa.array(docs[new]), "hashes": lists})


def repeated_runs(docs: DataFrame, window: int = 50, parts: int | None = None) -> DataFrame:
    """``doc_id`` and the hashes of its word runs that a document with a smaller id also holds.

    Runs are dealt to ``parts`` groups by their hash, each with a task of its own. By default
    their number follows the text: one for each ``PART_BYTES``, and two for each shuffle
    partition at least.
    """
    if not parts:
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        parts = max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // PART_BYTES)
    sent = in_small_batches(docs).where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(_sender(window, parts), _SENT)
    found = sent.repartition(parts, "part").groupBy("part").applyInArrow(_repeats(parts), _SENT)
    return found.repartition(parts, "part").groupBy("part").applyInArrow(_by_document, "doc_id long, hashes array<long>")


def _remover(window: int, schema: pa.Schema | None = None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, hashes = batch.column(1), batch.column(2)
            n_words, n_removed, kept = [], [], []
            for block in blocks(texts):
                rows = range(block.first, block.first + len(block))
                n_words.append(block.n_words)
                removed = np.zeros(len(block.starts), bool)
                if any(hashes[i].is_valid for i in rows):
                    keys, at, row = block.windows(window)
                    for r, i in enumerate(rows):
                        if hashes[i].is_valid:
                            own = slice(*np.searchsorted(row, (r, r + 1)))
                            hit = at[own][np.isin(keys[own].view(np.int64), hashes[i].values.to_numpy())]
                            edges = np.zeros(len(removed) + 1, np.int64)
                            np.add.at(edges, hit, 1)
                            np.add.at(edges, hit + window, -1)
                            removed |= np.cumsum(edges)[:-1] > 0
                gone = np.r_[0, np.cumsum(removed)][block.splits]
                n_removed.append(np.diff(gone))
                for r in range(len(block)):
                    a, b = block.bounds[r], block.bounds[r + 1]
                    if gone[r] == gone[r + 1]:
                        kept.append(block.data[a:b].tobytes())
                        continue
                    first, last = block.splits[r], block.splits[r + 1]
                    turns = np.flatnonzero(np.diff(np.r_[True, removed[first:last], True].astype(np.int8)))
                    ends = np.r_[block.starts[first:last], b]
                    kept.append(b"".join(block.data[ends[x] : ends[y]].tobytes() for x, y in turns.reshape(-1, 2)))
            flat = [pa.array(np.concatenate(x) if x else [], pa.int64()) for x in (n_words, n_removed)]
            yield pa.record_batch([batch.column(0), *flat, pa.array(kept, pa.binary()).cast(pa.string())],
                                  names=["document", "n_words", "n_removed", "kept_text"])

    return run


def remove_repeated_passages(docs: DataFrame, window: int = 50, parts: int | None = None) -> DataFrame:
    """Each document without the passages that an earlier document holds.

    Returns ``document`` (a struct of all columns but ``text``, whatever their names),
    ``n_words``, ``n_removed`` and ``kept_text``, the text without the removed words; the
    white space around kept words stays. One row for each row of ``docs``.

    A null text is empty. Texts shorter than ``window`` words stay whole. Rows that share a
    ``doc_id`` are one document: what they repeat from each other stays. Rows without a
    ``doc_id`` stay whole and remove nothing elsewhere.
    """
    found = repeated_runs(docs, window, parts).withColumnsRenamed({"doc_id": "_id", "hashes": "_hashes"})
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document")
    rows = docs.select(rest, "text", F.col("doc_id").cast("long").alias("_doc"))
    joined = rows.join(found, F.col("_doc") == F.col("_id"), "left").select("document", "text", "_hashes")
    kind = joined.schema["document"].dataType.simpleString()
    return joined.mapInArrow(_remover(window), f"document {kind}, n_words long, n_removed long, kept_text string")


def passage_report(docs: DataFrame, window: int = 50) -> DataFrame:
    """Words and removed words of each document, with a digest of the words that stay."""
    kept = F.trim(F.regexp_replace("kept_text", r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_passages(docs, window).select(
        "document.doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))
