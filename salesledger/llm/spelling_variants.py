"""Rare spellings grouped under the common word they differ from by one character.

All words are numbered as paths in two tries, one read forwards and one backwards. A node of
the first stands for a beginning of words, a node of the second for an ending. A word that
skips one character is then a pair of two integers: the node before the gap and the node
after it. Words with an equal pair differ in that character only. A word cut in two without
a gap meets those that have one character more at the cut. So every neighbour is found, and
nothing else, by one shuffle on pairs of integers; a pair's group holds at most one word for
each letter of the alphabet.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesledger.llm.storage import in_small_batches, settled

HELD_WORDS = 500_000  # counts a task holds before it hands them on


def word_counts(docs: DataFrame, min_length: int = 7, slip_every: int | None = None) -> DataFrame:
    """``word`` and ``n``, its occurrences, for runs of Latin letters of at least ``min_length``.

    Only A to Z are lower-cased. ``slip_every`` adds typing errors, to try the grouping on: a
    run loses a character in each document for which the CRC-32 of ``<doc_id>:<run>`` is
    divisible by it; that checksum also chooses the character.
    """
    letters = re.compile(f"[a-z\\u00C0-\\u00FF]{{{min_length},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = letters.findall(text.encode().lower().decode())
                if not slip_every:
                    found.update(words)
                    continue
                seed = zlib.crc32(f"{doc_id}:".encode())
                for word, n in Counter(words).items():
                    check = zlib.crc32(word.encode(), seed)
                    if check % slip_every == 0:
                        at = check % len(word)
                        word = word[:at] + word[at + 1 :]
                    found[word] += n
            if len(found) > HELD_WORDS:
                yield pa.record_batch([pa.array(list(found)), pa.array(list(found.values()), pa.int64())], names=["word", "n"])
                found.clear()
        yield pa.record_batch([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["word", "n"])

    counts = in_small_batches(docs).select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, "word string, n long")
    return counts.where(F.length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n"))


def _shared(a: str, b: str) -> int:
    """How many characters ``a`` and ``b`` begin with in common."""
    if b.startswith(a):
        return len(a)
    return next(i for i, x in enumerate(a) if b[i : i + 1] != x)


class Trie:
    """Numbers the trie nodes of sorted words as they come: a new node for each new beginning."""

    def __init__(self, word: str = "", nodes: list[int] | None = None, free: int = 1):
        self.word, self.nodes, self.free = word, nodes or [0], free

    def add(self, word: str) -> list[int]:
        """The node of each beginning of ``word``, from none to all of its characters."""
        known = _shared(self.word, word)
        end = self.free + len(word) - known
        self.word, self.nodes, self.free = word, [*self.nodes[: known + 1], *range(self.free, end)], end
        return self.nodes


def with_trie_nodes(words: DataFrame, column: str, name: str) -> DataFrame:
    """``words`` with the trie nodes of ``column`` as array ``name``.

    The words are sorted over all partitions. Each partition first numbers its own nodes; from
    its first and last word, the only things that reach Spark's driver, it then learns which
    nodes it shares with the partitions before it. Words must be distinct.
    """
    parts = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = settled(words.repartitionByRange(parts, column).sortWithinPartitions(column))
    place = ordered.columns.index(column)

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, first = Trie(), None
        for word in chain.from_iterable(b.column(0).to_pylist() for b in batches):
            first = word if first is None else first
            trie.add(word)
        if first is not None:
            yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "first": first, "last": trie.word, "nodes": trie.nodes, "free": trie.free}])

    before, word, nodes, offset = {}, "", [0], 0
    summary = ordered.select(column).mapInArrow(ends, "part long, first string, last string, nodes array<long>, free long")
    for r in sorted(summary.collect()):
        known = _shared(word, r.first)
        before[r.part] = (word, nodes, offset + known + 1)
        known = min(known, _shared(r.first, r.last))
        nodes = [*nodes[: known + 1], *(offset + n for n in r.nodes[known + 1 :])]
        word, offset = r.last, offset + r.free

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = None
        for batch in batches:
            trie = trie or Trie(*before[TaskContext.get().partitionId()])
            found = [trie.add(word) for word in batch.column(place).to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(found, pa.list_(pa.int64()))], names=[*batch.schema.names, name])

    schema = ", ".join(f"{c} {t}" for c, t in ordered.dtypes)
    return ordered.mapInArrow(number, f"{schema}, {name} array<long>")


def _neighbours(words: DataFrame) -> DataFrame:
    """``id``, ``n_near`` (words one character away) and ``best`` (the commonest of them).

    ``words`` has ``word``, ``n``, and its nodes ``before`` and ``after`` of both tries.
    """
    size, letters = F.length("word"), F.split("word", "")
    ending = F.reverse("after")
    # Leaving out either of two equal letters in a row gives the same word, so only the last
    # of them may meet words without a gap (skips = 2).
    next_letter = F.concat(F.slice(letters, F.lit(2), size), F.array(F.lit("")))
    skips = F.zip_with(letters, next_letter, lambda a, b: F.when(a == b, 1).otherwise(2))
    gaps = F.arrays_zip(F.slice("before", F.lit(1), size).alias("before"), F.slice(ending, F.lit(2), size).alias("after"), skips.alias("skips"))
    cuts = F.arrays_zip(F.col("before"), ending.alias("after"), F.array_repeat(F.lit(0), size + 1).alias("skips"))
    keys = words.select("id", "n", F.explode(F.concat(gaps, cuts)).alias("key")).select("id", "n", "key.*")
    groups = keys.groupBy("before", "after").agg(F.collect_list(F.struct("n", (-F.col("id")).alias("id"), "skips")).alias("words")).where(F.size("words") > 1)

    def near(word: Column) -> Column:
        return F.filter("words", lambda other: (other["id"] != word["id"]) & (other["skips"] + word["skips"] >= 2))

    found = groups.select(F.explode(F.transform("words", lambda w: F.struct(w["id"].alias("id"), near(w).alias("near")))).alias("w")).where(F.size("w.near") > 0)
    return found.groupBy((-F.col("w.id")).alias("id")).agg(F.sum(F.size("w.near")).cast("long").alias("n_near"), F.max(F.array_max("w.near")).alias("best"))


def _roots(links: DataFrame) -> DataFrame:
    """``links`` (id, form) with the last form that is reached from each; every round doubles the steps taken."""
    links = settled(links.withColumn("root", F.col("form")))
    while True:
        further = links.select(F.col("id").alias("root"), F.col("root").alias("next"))
        moved = settled(links.join(further, "root", "left").select("id", "form", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        links = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return links


def group_spellings(counts: DataFrame, min_ratio: int = 10) -> DataFrame:
    """The common spelling that each word of ``counts`` (``word``, ``n``) is likely meant to be.

    Two words are near if one inserted, deleted or replaced character turns one into the other.
    ``form`` is the commonest near word (ties: the first in code-point order) if it occurs at
    least ``min_ratio`` times as often, else null; ``root`` follows the forms to the last one.
    Also returns ``n``, ``n_near`` (near words) and ``form_n``. Words must be distinct and not
    null; an empty table gives an empty result.
    """
    words = with_trie_nodes(counts.select("word", "n"), "word", "before")
    # A word's own node grows in code-point order, so it serves as the word's number.
    words = words.withColumn("id", F.element_at("before", -1)).withColumn("reversed", F.reverse("word"))
    words = settled(with_trie_nodes(words, "reversed", "after"))
    near = settled(_neighbours(words))
    known = words.select("id", "word", "n")
    links = known.join(near, "id").where(F.col("best.n") >= min_ratio * F.col("n")).select("id", (-F.col("best.id")).alias("form"))

    def named(name: str, *more: Column) -> DataFrame:
        return known.select(F.col("id").alias(name), F.col("word").alias(f"{name}_word"), *more)

    linked = _roots(links).join(named("form", F.col("n").alias("form_n")), "form").join(named("root"), "root").select("id", "form_word", "root_word", "form_n")
    return known.join(near.select("id", "n_near"), "id", "left").join(linked, "id", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")


def spelling_report(docs: DataFrame, min_length: int = 7, min_count: int = 2, slip_every: int | None = 31) -> DataFrame:
    """The spellings of all words in ``docs`` that are long and frequent enough, grouped.

    Null and empty texts have no words. Repeated rows count each time.
    """
    return group_spellings(word_counts(docs, min_length, slip_every).where(F.col("n") >= min_count))
