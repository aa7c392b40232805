"""Personal identifiers in text: fixed patterns, and others learnt from the words around them.

E-mail addresses, IP addresses, card numbers and phone numbers that fixed patterns find are
the seeds. The words right before and after each seed become lexical patterns. Patterns and
the number-like tokens that follow or precede them form a graph; scores pass from tokens to
patterns and back for a few rounds. Tokens in contexts that nearly always hold one kind of
identifier are then reported as that kind, though no fixed pattern knows their form. A number
written in groups, as in "030 1234 5678", is one token.

Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from functools import partial
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesledger.llm.arrays import before_each, bound, cut, in_blocks, text_slices
from salesledger.llm.storage import settled

KINDS = ("email", "ip", "card", "phone")

# Each finds what its plain form in the comment finds, in time linear in the text.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([ -]?[0-9])+ with 13 to 19 digits
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A token with a digit or an at sign, for what the patterns above do not know. White space is
# spelled out: with \s inside a negated class, Java's search takes seven times as long.
_SPACE = r" \t\n\x0B\f\r"
TOKEN = rf"(?<![^{_SPACE}])[^{_SPACE}0-9@]*+[0-9@][^{_SPACE}]*+"
# What parts the groups of one number, and the groups before and after it. A comma or full stop
# ends a number, a plus sign begins one, and wider gaps lie between columns.
GROUP_GAP = r"^(?:[ \t]{1,3}| [/.-] )$"
GROUP_BEFORE = r"^[\"'\[(]*+\+?[0-9()/.-]*[0-9)/-]$"
GROUP_AFTER = r"^[0-9(/-][0-9()/.-]*+[^0-9A-Za-z@]*+$"
_SPANS = "array<struct<kind:int,start:int,end:int,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    digits = F.lpad(_digits(value), 20, "0")
    doubled = F.translate(digits, "0123456789", "0246813579")
    return sum((F.substring(doubled if i % 2 else digits, i, 1).cast("int") for i in range(1, 21)), F.lit(0)) % 10 == 0


def _holds(kind: str, span: Column) -> Column:
    """Whether a match of the kind's pattern is a real one."""
    value = span["value"]
    if kind == "ip":
        return value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)(?:\.|$)){4}$")
    if kind == "card":
        return _passes_luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _matches(text: Column, pattern: str, kind: int, gap: str | None = None) -> Column:
    """All matches with their places (in characters, end exclusive), from the text between them.

    With ``gap``, ``near`` tells whether the text since the match before has that form.
    """
    none = F.array().cast(_SPANS.replace("value:string", "value:string,near:boolean") if gap else _SPANS)

    def measure(between: Column, value: Column) -> Column:
        near = [between.rlike(gap).alias("near")] if gap else []
        return F.struct(F.length(between).alias("skipped"), F.length(value).alias("length"), value.alias("value"), *near)

    def place(at: Column, m: Column) -> Column:
        start = at + m["skipped"]
        near = [m["near"].alias("near")] if gap else []
        return F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + m["length"]).alias("end"), m["value"].alias("value"), *near)

    def spans(found: Column) -> Column:
        measured = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(found)), found, measure)
        placed = bound(measured, lambda ms: F.zip_with(before_each(F.transform(ms, lambda m: m["skipped"] + m["length"]), add), ms, place))
        return F.when(F.size(found) > 0, placed).otherwise(none)

    return bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), spans)


def base_spans(text: Column) -> Column:
    """Identifiers that the fixed patterns find, by kind and place."""
    return F.concat(*[F.filter(_matches(text, PATTERNS[k], i), partial(_holds, k)) for i, k in enumerate(KINDS)])


def _outside(tokens: Column, spans: Column) -> Column:
    """``tokens`` that overlap none of ``spans``; each block of tokens is held against the spans within its reach."""
    def overlap(a: Column, start: Column, end: Column) -> Column:
        return (a["start"] < end) & (start < a["end"])

    def left(block: Column) -> Column:
        reach = F.filter(spans, lambda s: overlap(s, block[0]["start"], F.element_at(block, -1)["end"]))
        return bound(reach, lambda near: F.filter(block, lambda t: ~F.exists(near, lambda s: overlap(s, t["start"], t["end"]))))

    return F.when((F.size(tokens) == 0) | (F.size(spans) == 0), tokens).otherwise(F.flatten(F.transform(in_blocks(tokens), left)))


def _numbers(slices: Column, tokens: Column) -> Column:
    """``tokens`` with the groups of one number made one; without those of under five digits and no at sign."""
    def same(before: Column, after: Column) -> Column:
        # A token left out between the two makes their distance larger than any gap.
        return F.coalesce(after["near"] & (after["start"] - before["end"] <= 3)
                          & before["value"].rlike(GROUP_BEFORE) & after["value"].rlike(GROUP_AFTER), F.lit(False))

    firsts = F.filter(tokens, lambda t, i: ~same(F.get(tokens, i - 1), t))
    lasts = F.filter(tokens, lambda t, i: ~same(t, F.get(tokens, i + 1)))

    def whole(first: Column, last: Column) -> Column:
        value = F.when(first["end"] == last["end"], first["value"]).otherwise(cut(slices, first["start"], last["end"] - first["start"]))
        return F.struct(first["kind"].alias("kind"), first["start"].alias("start"), last["end"].alias("end"), value.alias("value"))

    return F.filter(F.zip_with(firsts, lasts, whole), lambda t: (F.length(_digits(t["value"])) >= 5) | t["value"].contains("@"))


def _annotated(docs: DataFrame) -> DataFrame:
    """Fixed-pattern spans of each row, and every number-like token with the words beside it."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id"), F.xxhash64(text).alias("digest"), text.alias("text")).withColumn("base", base_spans(F.col("text")))
    tokens = bound(_matches(F.col("text"), TOKEN, -1, GROUP_GAP), lambda found: _outside(found, F.col("base")))

    def beside(m: Column) -> Column:
        before = F.split(F.rtrim(F.translate(cut(F.col("slices"), F.greatest(F.lit(0), m["start"] - 40), F.least(m["start"], F.lit(40))), "\t\n\r", "   ")), " ")
        after = F.split(F.ltrim(F.translate(cut(F.col("slices"), m["end"], F.lit(40)), "\t\n\r", "   ")), " ")
        return F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value"),
                        F.array(F.concat(F.lit("<"), F.lower(F.element_at(before, -1))), F.concat(F.lit(">"), F.lower(after[0]))).alias("cues"))

    numbers = _numbers(F.col("slices"), F.col("tokens"))
    return rows.withColumn("tokens", tokens).withColumn("slices", text_slices(F.col("text"))).select("doc_id", "digest", "base", F.transform(F.concat("base", numbers), beside).alias("mentions"))


def _confident_cues(mentions: DataFrame, rounds: int, min_seeds: int, min_confidence: float) -> DataFrame:
    """``cue`` and ``kind`` of the contexts that nearly always hold identifiers of one kind.

    A context's confidence is the summed score of its distinct tokens over their number plus
    one. A seed scores 1; another token scores as much as its most confident context.
    """
    graph = settled(mentions.select(F.explode("cues").alias("cue"), F.xxhash64("value").alias("token"), "kind")
                    .where(F.length("cue") > 1).groupBy("cue", "token").agg(F.max("kind").alias("kind")))
    sizes = graph.groupBy("cue").agg(F.count("*").alias("n")).where(F.col("n") >= min_seeds)
    graph = settled(graph.join(sizes, "cue"))
    scores = graph.where("kind >= 0").select("token", "kind", F.lit(1.0).alias("score")).distinct()
    seeds = scores
    for _ in range(rounds):
        cues = settled(graph.select("cue", "n", "token").join(scores, "token").groupBy("cue", "kind").agg(
            (F.sum("score") / (F.first("n") + 1)).alias("confidence"), F.count_if(F.col("score") == 1).alias("seeds"))
            .where((F.col("seeds") >= min_seeds) & (F.col("confidence") >= min_confidence)))
        reached = graph.where("kind < 0").select("cue", "token").join(cues, "cue").groupBy("token").agg(
            F.max_by("kind", "confidence").alias("kind"), F.max("confidence").alias("score"))
        scores = seeds.unionByName(reached.select("token", "kind", "score"))
    return cues.select("cue", "kind", "confidence")


def find_identifiers(docs: DataFrame, rounds: int = 3, min_seeds: int = 8, min_confidence: float = 0.75) -> DataFrame:
    """``doc_id``, ``digest`` (of the text), ``base`` and ``spans`` of each row of ``docs``.

    ``base`` holds what the fixed patterns find and ``spans`` adds what the learnt contexts
    find, each as structs (kind: place in ``KINDS``, start, end, value) in order of kind and
    start. A context needs ``min_seeds`` different seeds of one kind and ``min_confidence``.

    A null text is empty and has no spans. Repeated rows are each reported, and count once
    as evidence.
    """
    rows = settled(_annotated(docs))
    mentions = rows.select("doc_id", "digest", F.explode("mentions").alias("m")).select("doc_id", "digest", "m.*")
    cues = _confident_cues(mentions, rounds, min_seeds, min_confidence).withColumnRenamed("kind", "found")
    more = (mentions.where("kind < 0").withColumn("cue", F.explode("cues")).join(cues, "cue")
            .groupBy("doc_id", "digest", "start", "end", "value").agg(F.max_by("found", "confidence").alias("kind"))
            .groupBy(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"))
            .agg(F.collect_list(F.struct("kind", "start", "end", "value")).alias("more")))
    both = rows.join(more, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left")
    spans = F.array_sort(F.concat("base", F.coalesce("more", F.array().cast(_SPANS))))
    return both.select("doc_id", "digest", "base", spans.alias("spans"))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def identifier_report(docs: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the fixed-pattern spans, and all spans as text."""
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(i).__eq__)).cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return find_identifiers(docs).select("doc_id", *counts, F.sha2(_listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                                         _listed(F.col("spans")).alias("spans"))


def mask_identifiers(docs: DataFrame) -> DataFrame:
    """``docs`` with each identifier in ``text`` replaced by its kind in angle brackets.

    Overlapping identifiers become one, named after the first. Texts without identifiers
    stay as they are, null included.
    """
    found = find_identifiers(docs).where(F.size("spans") > 0).select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"), "spans")
    found = found.dropDuplicates(["_id", "_digest"]).withColumnRenamed("spans", "_spans")
    by_start = F.array_sort(F.transform("_spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    # Each with the end of all before it: where the text since the last identifier begins.
    ended = bound(by_start, lambda spans: F.zip_with(before_each(F.transform(spans, lambda s: s["end"]), F.greatest), spans, lambda end, s: F.struct(
        end.alias("from"), s["start"].alias("start"), s["kind"].alias("kind"))))
    names = F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS])
    parts = F.transform(F.filter(ended, lambda s: s["from"] <= s["start"]), lambda s: (
        F.concat(cut(F.col("_slices"), s["from"], s["start"] - s["from"]), names[s["kind"]])))
    last = F.array_max(F.transform("_spans", lambda s: s["end"]))
    masked = F.concat(F.array_join(parts, ""), F.substring("text", last + 1, F.length("text")))
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document")
    rows = docs.select(rest, "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("digest"))
    joined = rows.join(found, F.col("document.doc_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left")
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(masked)
    slices = F.when(F.col("_spans").isNotNull(), text_slices(F.col("text")))
    return joined.withColumn("_slices", slices).select(*[(text if c == "text" else F.col(f"document.`{c}`")).alias(c) for c in docs.columns])
