"""Secret scans, spelling groups and source divergence against brute force, on made-up rows."""

from __future__ import annotations

import collections
import hashlib
import random
import re
import zlib

import pytest

from salesledger.llm.secret_scan import KINDS, find_secrets, secret_report
from salesledger.llm.source_divergence import source_divergence
from salesledger.llm.spelling_variants import group_spellings, spelling_report

SCHEMA = "doc_id long, text string, lang string, source string, word string, n long, rank int"  # the last three clash with names used inside
LATIN = re.compile("[A-Za-zÀ-ÿ]+")
TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def _lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Texts of few different words, with typing errors, odd letters, copies, nulls and a long word."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcßé") for _ in range(rng.randint(3, 9))) for _ in range(60)]
    found = []
    for i in range(300):
        text = [rng.choice(words[: rng.choice([3, 60])]) for _ in range(rng.choice([0, 5, 80]))]
        text += [w[: len(w) // 2] + rng.choice(["", "c", "cc"]) + w[len(w) // 2 + 1 :] for w in rng.sample(words, 3)]
        found.append((i, rng.choice([" ", "\n", "_7 "]).join(text), rng.choice(["en", "pt", "", None]), rng.choice(["a", "a", "a", "b", "é", None])))
    found += [found[0], found[0], (400, None, "en", "silent"), (401, "", "xx", "only"), (402, "ONE Word \U0001f600 x", "yy", "only"),
              (403, "abcabca" * 3000 + " " + "abcabca" * 3000, "en", "a")]
    return [(*r, "x", 1, 2) for r in found]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def _spellings(rows: list[tuple]) -> set[tuple]:
    counts: collections.Counter = collections.Counter()
    for doc_id, text, *_ in rows:
        for word in map(_lower, LATIN.findall(text or "")):
            check = zlib.crc32(f"{doc_id}:{word}".encode())
            at = check % len(word)
            counts[word[:at] + word[at + 1 :] if check % 31 == 0 else word] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}

    def near(a: str, b: str) -> bool:
        if abs(len(a) - len(b)) > 1 or a == b:
            return False
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        a, b = sorted((a, b), key=len)
        same = next((i for i, x in enumerate(a) if b[i] != x), len(a))
        return a[same:] == b[same + 1 :]

    groups = {w: [v for v in counts if near(w, v)] for w in counts}
    best = {w: min(g, key=lambda v: (-counts[v], v)) for w, g in groups.items() if g}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(groups[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_spellings_match_all_pairs(docs, rows):
    found = [tuple(r) for r in spelling_report(docs).collect()]
    wanted = _spellings(rows)
    assert len(found) == len(set(found)) and set(found) == wanted
    assert any(form for _, form, *_ in wanted) and max(n for *_, n, _ in wanted) > 2


def test_forms_are_followed_to_the_last_one(spark):
    """A slip of a slip leads to the word itself, over more steps than one round takes."""
    counts = {"abcdefg": 5 * 10**5, "abcdefgh": 5 * 10**4, "abcdefghi": 5000, "abcdefghij": 500, "abcdefghijk": 50, "abcdefghijkl": 5, "zebracrossing": 5}
    found = {r.word: r for r in group_spellings(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert found["abcdefghijkl"].form == "abcdefghijk" and found["abcdefghijkl"].form_n == 50
    assert {w: r.root for w, r in found.items()} == {w: "abcdefg" if w != "zebracrossing" else w for w in counts}


def _divergence(rows: list[tuple]) -> set[tuple]:
    uses, spread = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for _, text, lang, source, *_ in rows:
        terms = [_lower(t) for t in TERM.findall(text or "")]
        uses[lang or "", source or ""].update(terms)
        spread[lang or ""].update(set(terms))
    found = set()
    for lang, spread_in in spread.items():
        kept = [t for t, n in spread_in.items() if n >= 3]
        own = {s: c for (x, s), c in uses.items() if x == lang}

        def share(count, kept=kept):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        p, q = {s: share(c) for s, c in own.items()}, share(sum(own.values(), collections.Counter()))

        def f(a, b):
            return (a - b) * (a - b) // b

        for s, count in own.items():
            pairs = [(o, sum(f(p[s][t], p[o][t]) for t in kept)) for o in own if o != s]
            terms = [(t, f(p[s][t], q[t])) for t in kept if count[t] and p[s][t] > q[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                found |= {(lang, s, part, *x, i + 1) for i, x in enumerate(items) if part == "pair" or i < 200}
    return found


def test_divergence_matches_plain_counting(docs, rows):
    found = [tuple(r) for r in source_divergence(docs).collect()]
    wanted = _divergence(rows)
    assert len(found) == len(set(found)) and set(found) == wanted
    assert any(r[:4] == ("en", "silent", "pair", "a") for r in wanted)


def test_fixed_secret_patterns(spark):
    """Credentials here are made up for the test."""
    texts = ['é\U0001f600 Token: "abc123", api_key=\'xyz_123.=\' password : short', "ſecret=abcdefgh AKIA" + "Z9" * 8 + " AKIA123", "0f" * 12 + "g" + "ab" * 11,
             "secret: token = abcdefgh", None, "", "token=" + "ab" * 400_000]
    wanted = ["assign:3:17,assign:20:38", "access:16:36", "hex:0:24", "", "", "", "assign:0:800006,hex:6:800006"]
    found = {r.doc_id: r for r in secret_report(spark.createDataFrame([*enumerate(texts), (5, "")], "doc_id long, text string")).collect()}
    assert {i: r.spans for i, r in found.items()} == dict(enumerate(wanted))
    assert {i: r.base_sha256 for i, r in found.items()} == {i: hashlib.sha256(w.encode()).hexdigest() for i, w in enumerate(wanted)}
    assert [(r.n_assign, r.n_access, r.n_hex) for _, r in sorted(found.items())] == [(2, 0, 0), (0, 1, 0), (0, 0, 1), (0, 0, 0), (0, 0, 0), (0, 0, 0), (1, 0, 1)]


def test_random_strings_near_sensitive_words_are_found(spark):
    """Of strings that no fixed pattern knows, random ones are reported, names and dates are not (all made up)."""
    rng = random.Random(1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    names = ["user", "profile", "settings", "session", "cache", "config", "server", "client", "request", "handler", "update", "load"]
    texts, hidden = [], {}
    for i in range(400):
        code = " ".join("_".join(rng.sample(names, 3)) + f"({rng.randint(0, 9)});" for _ in range(15))
        if i % 4 == 0:
            hidden[i] = "".join(rng.choice(letters) for _ in range(32))
            text = f"{code} the login password is {hidden[i]} {code}"
        elif i % 4 == 1:
            text = f"{code} the login password is in {'_'.join(rng.sample(names, 3))}_v2 {code}"
        elif i % 4 == 2:
            text = f"{code} {''.join(rng.choice(letters) for _ in range(32))} {code}"  # random, but nothing near says secret
        else:
            text = f"{code} token of 2024-03-01T10 {code}"
        texts.append((i, text))
    texts += [(1000 + i, texts[0][1]) for i in range(50)]  # copies don't make a secret familiar
    found = {r.doc_id: r.spans for r in find_secrets(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    at = {i: [(s.start, s.end) for s in spans if KINDS[s.kind] == "novel"] for i, spans in found.items()}
    right = sum(at[i] == [(t.index(hidden[i]), t.index(hidden[i]) + 32)] for i, t in texts[:400] if i in hidden)
    assert right >= 97 and at[1003] == at[0] != []
    assert sum(bool(at[i]) for i in range(400) if i % 4) <= 3


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for report in (secret_report, spelling_report, source_divergence):
        assert report(none).collect() == []
