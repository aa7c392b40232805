"""How the vocabularies of a language's sources differ, from each other and from the whole.

Each Spark task holds some of the columns of the matrix of sources by terms. It keeps them
as a K-squared quadtree: the matrix is halved both ways, and a quadrant without any count
has no node. Every two sources are compared by descending the tree with both at once. Where
neither has a node, all terms below cost the same, so they are counted and priced together.
Only terms that one of the two uses are compared one by one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesledger.llm.storage import in_small_batches, settled

SCALE = 1_000_000_000
PAIRS = 1 << 18  # quadrant pairs compared at a time
HELD_TERMS = 300_000  # counts a task holds before it hands them on

# ASCII letters in lower case, bytes of other characters as they are, all else a blank.
_TERM_BYTES = bytes(c if c >= 0x80 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` (occurrences) and ``docs`` (rows holding the term)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: dict[tuple[str, str], Counter] = defaultdict(Counter)
        rows: dict[tuple[str, str], Counter] = defaultdict(Counter)

        def handed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), found in uses.items():
                if found:
                    size, in_rows = len(found), rows[lang, source]
                    yield pa.record_batch([
                        pa.repeat(pa.scalar(lang), size), pa.repeat(pa.scalar(source), size), pa.array(list(found), pa.binary()).cast(pa.string()),
                        pa.array(list(found.values()), pa.int64()), pa.array([in_rows[t] for t in found], pa.int64())], names=names)
            uses.clear()
            rows.clear()

        for batch in batches:
            texts = batch.column(2).cast(pa.binary())
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts, strict=True):
                terms = text.as_py().translate(_TERM_BYTES).split()
                uses[lang, source].update(terms)
                rows[lang, source].update(set(terms))
            if sum(map(len, uses.values())) > HELD_TERMS:
                yield from handed_on()
        yield from handed_on()

    names = ["lang", "source", "term", "n", "docs"]
    texts = in_small_batches(docs).select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = texts.mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * (counts + 1) / totals), exactly, for totals below 2**53."""
    rest, out = counts + 1, np.zeros(np.broadcast(counts, totals).shape, np.int64)
    for _ in range(3):  # three decimal digits at a time, so nothing exceeds 64 bits
        digits, rest = np.divmod(rest * 1000, totals)
        out = out * 1000 + digits
    return out + 1


def surprise(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """floor((p - q)**2 / q)."""
    return (p - q) ** 2 // q


class CountTree:
    """A K-squared quadtree over a small matrix of counts; ``levels[i]`` marks the quadrants of side 2**i."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self.levels = [counts > 0]
        while max(self.levels[-1].shape) > 1:
            below = self.levels[-1]
            below = np.pad(below, [(0, n % 2) for n in below.shape])
            self.levels.append(below[::2, ::2] | below[1::2, ::2] | below[::2, 1::2] | below[1::2, 1::2])

    def descend(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Compare all rows with all rows: level, quadrants of both rows, of the column, and whether any is there.

        Pairs of quadrants are given where neither is there, and at the leaves.
        """
        root = np.zeros(1, np.int64)
        waiting = [(len(self.levels) - 1, root, root, root)]
        while waiting:
            level, a, b, column = waiting.pop()
            there = self.levels[level][a, column] | self.levels[level][b, column]
            if not level:
                yield level, a, b, column, there
                continue
            if not there.all():
                yield level, a[~there], b[~there], column[~there], there[~there]
            a, b, column = a[there], b[there], column[there]
            if not len(a):
                continue
            corner = np.arange(8)
            a, b, column = ((2 * x[:, None] + (corner >> i & 1)).ravel() for i, x in enumerate((a, b, column)))
            height, width = self.levels[level - 1].shape
            inside = np.flatnonzero((a < height) & (b < height) & (column < width))
            for first in range(0, len(inside), PAIRS):
                part = inside[first : first + PAIRS]
                waiting.append((level - 1, a[part], b[part], column[part]))


def pair_values(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """For each two rows of ``counts``, the summed surprise of the first against the second.

    ``totals`` is each row's divisor: its sum over all columns, also those elsewhere, and their number.
    """
    n_rows, n_columns = counts.shape
    share, unused = shares(counts, totals[:, None]), shares(np.zeros(n_rows, np.int64), totals)
    values, empty = np.zeros((n_rows, n_rows), np.int64), np.zeros((n_rows + 1, n_rows + 1), np.int64)
    for level, a, b, column, there in CountTree(counts).descend():
        if not level:
            np.add.at(values, (a[there], b[there]), surprise(share[a[there], column[there]], share[b[there], column[there]]))
            a, b, column = a[~there], b[~there], column[~there]
        # Add the number of columns to a rectangle of row pairs, by its corners.
        side = 1 << level
        width = np.minimum((column + 1) * side, n_columns) - column * side
        (a, a_end), (b, b_end) = ((x * side, np.minimum((x + 1) * side, n_rows)) for x in (a, b))
        for i, j, sign in ((a, b, 1), (a_end, b, -1), (a, b_end, -1), (a_end, b_end, 1)):
            np.add.at(empty, (i, j), sign * width)
    return values + empty.cumsum(0).cumsum(1)[:-1, :-1] * surprise(unused[:, None], unused[None, :])


def _best(marks: pa.Table, top: int) -> pa.Table:
    """The ``top`` rows of largest value for each ``row``, ties in order of ``item``."""
    marks = marks.sort_by([("row", "ascending"), ("value", "descending"), ("item", "ascending")])
    row = marks["row"].to_numpy()
    return marks.filter(pa.array(np.arange(len(row)) - np.searchsorted(row, row) < top))


def source_divergence(docs: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """Each source against every other of its language, and the terms that mark it.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part ``pair`` has a
    row for each other source of the language; part ``term`` the ``top`` terms that a source
    uses more than its language does. Terms in under ``min_docs`` rows of a language don't
    count. Null and empty texts count as sources without terms there; null languages and
    sources are empty strings. Repeated rows count each time.

    Every pair of a language's sources is in the result, so a table of the sources is small
    beside it; that table goes to every task.
    """
    by_term = term_counts(docs).groupBy("lang", "term").agg(
        F.sum("n").alias("total"), F.sum("docs").alias("docs"), F.collect_list("source").alias("sources"), F.collect_list("n").alias("counts"))
    matrix = settled(by_term.where(F.col("docs") >= min_docs).drop("docs"))
    groups = settled(docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source")).distinct())
    used = matrix.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("c")).groupBy("lang", F.col("c.sources").alias("source")).agg(F.sum("c.counts").alias("n"))

    sources: dict[str, list[str]] = defaultdict(list)
    totals: dict[str, list[int]] = defaultdict(list)
    terms = {r.lang: r["count"] for r in matrix.groupBy("lang").count().collect()}
    for r in groups.join(used, ["lang", "source"], "left").collect():
        if r.lang in terms:
            sources[r.lang].append(r.source)
            totals[r.lang].append((r.n or 0) + terms[r.lang])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        marks: dict[str, pa.Table] = {}
        for batch in batches:
            for lang in pc.unique(batch.column(0)).to_pylist():
                own, names, total = batch.filter(pc.equal(batch.column(0), lang)), pa.array(sources[lang]), np.array(totals[lang])
                column = pc.list_parent_indices(own.column(3)).to_numpy()
                row = pc.index_in(pc.list_flatten(own.column(3)), names).to_numpy()
                n = pc.list_flatten(own.column(4)).to_numpy()
                counts = np.zeros((len(names), own.num_rows), np.int64)
                counts[row, column] = n
                sums[lang] = sums.get(lang, 0) + pair_values(counts, total)
                # The language's divisor has all sources' counts, and the number of terms once.
                whole = total.sum() - (len(names) - 1) * terms[lang]
                p, q = shares(n, total[row]), shares(own.column(2).to_numpy(), whole)[column]
                more = np.flatnonzero(p > q)
                found = pa.table({"row": row[more], "item": own.column(1).take(pa.array(column[more])), "value": surprise(p[more], q[more])})
                found = pa.concat_tables([marks[lang], found]) if lang in marks else found
                marks[lang] = _best(found, top) if found.num_rows > HELD_TERMS else found
        for lang, value in sums.items():
            names, found = pa.array(sources[lang]), _best(marks[lang], top)
            a, b = np.nonzero(~np.eye(len(names), dtype=bool))
            for part, row, item, worth in (("pair", a, names.take(pa.array(b)), value[a, b]), ("term", found["row"].to_numpy(), found["item"], found["value"])):
                yield from pa.table({"lang": pa.repeat(pa.scalar(lang), len(row)), "source": names.take(pa.array(row)),
                                     "part": pa.repeat(pa.scalar(part), len(row)), "item": item, "value": worth}).to_batches()

    found = settled(matrix.select("lang", "term", "total", "sources", "counts").mapInArrow(
        run, "lang string, source string, part string, item string, value long"))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.join(others, "lang").where("source <> item").select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    pairs = pairs.union(found.where("part = 'pair'")).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))

    best = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    marks = found.where("part = 'term'").withColumn("rank", best).where(F.col("rank") <= top)
    return pairs.withColumn("rank", best).union(marks)
