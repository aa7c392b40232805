"""Near-duplicate groups by SimHash fingerprints, compared exactly in tiles.

A fingerprint bit is set where more than half of the document's word shingles have it set
in their XXH64. Fingerprints are laid out in tiles by the number of set bits in each
quarter. Two fingerprints within ``radius`` bits differ by at most ``radius`` in those four
counts taken together, so tile pairs further apart are skipped and every other pair is
compared by exclusive-or and bit count: no near pair is missed.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.llm.components import connected_components
from salesledger.llm.storage import in_small_batches, settled

COMPARED_AT_ONCE = 1 << 21  # pairs of fingerprints held in memory


def text_fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of one text: ASCII letters lower-cased, words joined by one space in each shingle."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(itertools.accumulate((len(w) + 1 for w in words), initial=0))
    size = min(shingle, len(words))
    hashes = [xxhash.xxh64_intdigest(joined[a : b - 1], seed) for a, b in zip(ends, ends[size:], strict=False)]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of each row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([text_fingerprint(x.as_py(), shingle, seed) for x in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0).cast(pa.int64()), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _near_links(own: np.ndarray, other: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is within ``radius`` bits, at most one for each fingerprint and slice."""
    step = max(1, COMPARED_AT_ONCE // max(1, len(other)))
    for i in range(0, len(own), step):
        a, b = np.nonzero(np.bitwise_count(own[i : i + step, None] ^ other[None, :]) <= radius)
        if len(a):
            # Join what is linked inside this slice and send a star instead of all pairs.
            label = np.arange(len(own) + len(other))
            x, y = a + i, b + len(own)
            while True:
                low = np.minimum(label[x], label[y])
                before = label.copy()
                np.minimum.at(label, x, low)
                np.minimum.at(label, y, low)
                label = label[label]
                if (label == before).all():
                    break
            both = np.concatenate([own, other])
            used = np.unique(np.concatenate([x, y]))
            yield both[used], both[label[used]]


def _tile_links(radius: int):
    def run(table: pa.Table) -> pa.Table:
        tiles: dict[tuple[int, int], tuple[list, list]] = {}
        for tile, slot, home, found in zip(*(table[c].to_pylist() for c in ("tile", "slot", "home")),
                                           table["found"].combine_chunks(), strict=True):
            tiles.setdefault((tile, slot), ([], []))[not home].append(found.values.to_numpy().view(np.uint64))
        out = []
        for own, visitors in tiles.values():
            if own:
                own = np.concatenate(own)
                out += _near_links(own, np.concatenate([own, *visitors]), radius)
        ends = [np.concatenate([x[i] for x in out]).view(np.int64) if out else np.zeros(0, np.int64) for i in (0, 1)]
        return pa.table({"a": ends[0], "b": ends[1]}).filter(pc.not_equal(pa.array(ends[0]), pa.array(ends[1])))

    return run


def near_links(found: DataFrame, radius: int = 3, tile_size: int = 1 << 16) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints of ``found`` within ``radius`` bits.

    A tile holds the fingerprints with the same four quarter counts, cut into slots by a
    hash so that none outgrows about ``tile_size``. Each tile is sent to itself and to the
    later tiles whose counts differ by at most ``radius``.
    """
    spark = found.sparkSession
    quarter = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(0xFFFF)) for i in range(4)]
    tile = sum((q.cast("long") * 17**i for i, q in enumerate(quarter)), F.lit(0))
    most = found.groupBy(tile).count().agg(F.max("count")).first()[0] or 0
    slots = -(-most // tile_size) or 1
    tiles = found.groupBy(tile.alias("tile"), F.pmod(F.xxhash64("fingerprint"), F.lit(slots)).alias("slot")).agg(
        F.collect_list("fingerprint").alias("found"))
    steps = [s for s in itertools.product(range(-radius, radius + 1), repeat=4) if sum(map(abs, s)) <= radius and s >= (0, 0, 0, 0)]
    step = F.explode(F.array(*[F.array(*map(F.lit, s)) for s in steps])).alias("step")
    counts = [F.floor(F.col("tile") / 17**i) % 17 + F.col("step")[i] for i in range(4)]
    inside = [(c >= 0) & (c <= 16) for c in counts]
    sent = tiles.select("tile", "slot", "found", step).where(inside[0] & inside[1] & inside[2] & inside[3])
    target = sum((c.cast("long") * 17**i for i, c in enumerate(counts)), F.lit(0))
    sent = sent.select(target.alias("target"), "tile", F.col("slot").alias("from"), "found",
                       F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"))
    home = (F.col("target") == F.col("tile")) & (F.col("slot") == F.col("from"))
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = sent.select(F.col("target").alias("tile"), F.col("slot").cast("long"), home.alias("home"), "found",
                        F.pmod(F.xxhash64("target", "slot"), F.lit(parts)).alias("part"))
    return dealt.groupBy("part").applyInArrow(_tile_links(radius), "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links of at most
    ``radius`` differing bits. Null and empty texts have fingerprint zero and link like any
    other. Rows that share a ``doc_id`` each keep their row; a row without one gets the
    group of its fingerprint.
    """
    marked = settled(fingerprints(docs, shingle))
    nodes = settled(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    links = near_links(nodes.select("fingerprint"), radius)
    groups = connected_components(links)
    members = nodes.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    ids = members.join(smallest, "component").select(F.col("fingerprint").alias("_f"), "component_id")
    return marked.join(ids, F.col("fingerprint") == F.col("_f")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """The rows of ``docs`` that stand for their near-duplicate group (its smallest ``doc_id``).

    Rows without a ``doc_id`` stay.
    """
    goes = near_duplicate_groups(docs, shingle, radius).where("doc_id <> component_id").select("doc_id")
    return docs.join(goes, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
