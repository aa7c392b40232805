"""Identifiers against plain regular expressions, and array expressions on arrays of several blocks."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from operator import add

from pyspark.sql import functions as F

from salesledger.llm import identifiers
from salesledger.llm.arrays import SLICE_CHARS, before_each, cut, text_slices


def _luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    "card": (r"[0-9]([ -]?[0-9])+", lambda v: 13 <= len(d := re.sub("[^0-9]", "", v)) <= 19 and _luhn(d)),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 9 <= len(re.sub("[^0-9]", "", v)) <= 15),
}


def test_fixed_patterns_match_plain_search_in_short_and_long_texts(spark):
    # Made-up addresses and numbers, with odd characters between them.
    pieces = ["+49 30 123 4567", " ", "\n", "1.2.3.4", "a.b@c.de", "4111 1111 1111 1111", "300.1.1.1", "x", "é", "😀", "5678", "-", ".", "@", "+1 ", ", "]
    r = random.Random(3)
    texts = {i: "".join(r.choices(pieces, k=2000 if i % 20 == 0 else 15)) for i in range(100)}
    found = identifiers.identifier_report(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert len(found) == len(texts)
    for row in found:
        spans = {k: [m.span() for m in re.finditer(p, texts[row.doc_id]) if real(m[0])] for k, (p, real) in PLAIN.items()}
        listed = ",".join(f"{k}:{a}:{b}" for k, own in spans.items() for a, b in own)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [len(own) for own in spans.values()]


def test_running_values_and_cuts_match_python(spark):
    r = random.Random(4)
    values = [[r.randint(0, 9) for _ in range(n)] for n in (0, 1, 63, 64, 65, 5000)]
    found = spark.createDataFrame([(v,) for v in values], "v array<int>").select(
        "v", before_each(F.col("v"), add).alias("sums"), before_each(F.col("v"), F.greatest).alias("tops")).collect()
    for row in found:
        assert row.sums == [0, *itertools.accumulate(row.v)][:len(row.v)]
        assert row.tops == [0, *itertools.accumulate(row.v, max)][:len(row.v)]
    text = "".join(r.choices("aé😀\n", k=3 * SLICE_CHARS + 7))
    places = [(0, 0), (0, 5), (SLICE_CHARS - 1, 2), (SLICE_CHARS, 1), (10, 2 * SLICE_CHARS), (3 * SLICE_CHARS, 40), (len(text), 40)]
    rows = spark.createDataFrame([(text, *p) for p in places], "text string, start int, length int")
    assert [x[0] for x in rows.select(cut(text_slices(F.col("text")), F.col("start"), F.col("length"))).collect()] == [text[a:a + n] for a, n in places]
