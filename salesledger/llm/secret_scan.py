"""Secrets in text and code: fixed patterns, and strings that won't compress where a secret would stand.

Passwords and keys are random, while names, paths and words repeat what is written around
them and elsewhere. So each unexplained string near a word such as "password" is compressed
after its own surroundings, with a dictionary of the corpus's identifiers. What it adds to
the compressed size is its novelty; a string that costs nearly a byte a character is reported.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesledger.llm.storage import in_small_batches, settled

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

SENSITIVE = re.compile(r"passw|passphrase|pwd|secret|token|credential|bearer|auth|login|(?:api|access|private|signing|encryption)[ _-]?key", re.I | re.A)
# A string with a letter and a digit: plain words, plain numbers and points in time are no secrets.
STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])(?![0-9]{4}-[0-9]{2}-[0-9]{2}(?:T|$))"
                    r"(?=[+/_=-]*(?:[A-Za-z][A-Za-z+/_=-]*[0-9]|[0-9][0-9+/_=-]*[A-Za-z]))[A-Za-z0-9+/_=-]{12,}")
IDENTIFIER = "[A-Za-z_][A-Za-z0-9_]{3,}"
BEFORE, AFTER, AROUND = 80, 40, 200  # characters: from a sensitive word on, up to one, and of surroundings each way

_SPAN = "struct<start:int,kind:int,end:int>"
_STRING = "struct<start:int,end:int,value:string,around:string>"


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of what the fixed patterns find, sorted."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), kind, m.end()) for kind, pattern in ((1, ACCESS), (2, HEX)) for m in pattern.finditer(text)]
    return sorted(found)


def unexplained_strings(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, str, str]]:
    """Start, end, value and surroundings of each string near a sensitive word and outside ``spans``."""
    words = [(m.start(), m.end()) for m in SENSITIVE.finditer(text)]
    if not words:
        return []
    taken = bytearray(len(text))
    for start, _, end in spans:
        taken[start:end] = b"\1" * (end - start)
    found = []
    for m in STRING.finditer(text):
        start, end = m.span()
        earlier, later = bisect_left(words, (start, 0)) - 1, bisect_left(words, (end, 0))
        near = earlier >= 0 and words[earlier][1] >= start - BEFORE or later < len(words) and words[later][0] <= end + AFTER
        if near and not any(taken[start:end]):
            around = text[max(0, start - AROUND) : start] + " " + text[end : end + AROUND]
            found.append((start, end, m[0], around.replace(m[0], "")))
    return found


def _scanned(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, strings = [], []
            for text in batch.column(1).to_pylist():
                spans.append(base_spans(text))
                strings.append(unexplained_strings(text, spans[-1]))
            yield pa.record_batch([
                batch.column(0), pa.array([[dict(zip(("start", "kind", "end"), s, strict=True)) for s in row] for row in spans], pa.list_(span)),
                pa.array([[dict(zip(("start", "end", "value", "around"), s, strict=True)) for s in row] for row in strings], pa.list_(string))],
                names=["doc_id", "base", "strings"])

    span = pa.struct([(c, pa.int32()) for c in ("start", "kind", "end")])
    string = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("value", pa.string()), ("around", pa.string())])
    rows = in_small_batches(docs).select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"doc_id long, base array<{_SPAN}>, strings array<{_STRING}>")


def identifiers(strings: DataFrame, most: int, min_uses: int) -> list[str]:
    """The ``most`` frequent identifiers in the surroundings of ``strings``, each in ``min_uses`` different ones.

    Copies of a passage count once, so a secret in many copies of a document stays novel.
    """
    places = strings.select(F.concat_ws(" ", "around", "value").alias("place")).distinct()
    names = places.select(F.explode(F.array_distinct(F.regexp_extract_all("place", F.lit(IDENTIFIER), F.lit(0)))).alias("name"))
    counts = names.groupBy("name").count().where(F.col("count") >= min_uses)
    return [r["name"] for r in counts.orderBy(F.desc("count"), "name").limit(most).collect()]


class Novelty:
    """Measures how many bytes a string adds to its compressed surroundings."""

    def __init__(self, names: list[str]):
        samples = [n.encode() for n in names]
        try:
            primed = zstandard.train_dictionary(1 << 16, samples)
        except zstandard.ZstdError:  # too few names to learn how often each letter occurs
            primed = zstandard.ZstdCompressionDict(b" ".join([b"password secret token", *reversed(samples)]), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        settings = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_BTULTRA2, window_log=17, hash_log=12, chain_log=12, search_log=5, min_match=3,
            target_length=256, write_content_size=False, write_checksum=False, write_dict_id=False)
        self._size = zstandard.ZstdCompressor(dict_data=primed, compression_params=settings).compress

    def __call__(self, value: str, around: str) -> float:
        """Added bytes for each character: about 0.6 for words, 0.75 for hex digits and 1 for random letters."""
        before = around.encode()
        return (len(self._size(before + value.encode())) - len(self._size(before))) / len(value)


def find_secrets(docs: DataFrame, min_novelty: float = 0.85, most_names: int = 20_000, min_uses: int = 3) -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` of each row of ``docs``.

    ``base`` holds what the fixed patterns find; ``spans`` adds strings near sensitive words
    whose novelty is at least ``min_novelty``. Both are arrays of structs (start, kind: place
    in ``KINDS``, end), sorted, in characters. The dictionary has at most ``most_names``
    identifiers. A null text is empty and has no spans. Repeated rows are each reported.
    """
    rows = settled(_scanned(docs))
    names = identifiers(rows.select(F.explode("strings").alias("s")).select("s.*"), most_names, min_uses)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty(names)
        for batch in batches:
            more = [[{"start": s["start"], "kind": 3, "end": s["end"]} for s in row if novelty(s["value"], s["around"]) >= min_novelty] if row else []
                    for row in batch.column(2).to_pylist()]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(more, batch.schema.field("base").type)], names=["doc_id", "base", "more"])

    found = rows.mapInArrow(run, f"doc_id long, base array<{_SPAN}>, more array<{_SPAN}>")
    return found.select("doc_id", "base", F.array_sort(F.concat("base", "more")).alias("spans"))


def _listed(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the fixed-pattern spans, and all spans as text."""
    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return find_secrets(docs).select("doc_id", *map(count, range(3)), F.sha2(_listed("base").cast("binary"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
