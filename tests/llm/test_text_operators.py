"""Training-text operators against brute force, exact round trips and held-out labels, on made-up rows."""

from __future__ import annotations

import base64
import hashlib
import itertools
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from salesledger.llm import html_text, identifiers, labelled_pages, merkle, ngram_rules, packing, sentencepiece_codec, simhash, substring_dedup, warc
from salesledger.llm import quality_classifier as quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, score double, _id long"  # the last two clash with names used inside


def _prose(rng: random.Random, n: int) -> str:
    return "".join("".join(rng.choice(["ta", "re", "mi", "só", "lu"]) for _ in range(rng.randint(1, 3))) + rng.choice([" ", " ", " ", ". ", "\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Prose with copies, near copies, a shared passage, nulls, empty and very long texts."""
    rng = random.Random(3)
    found: dict[int, str | None] = {i: _prose(rng, rng.choice([3, 40, 200])) for i in range(40)}
    passage = _prose(rng, 70)
    for i in (5, 9, 21):
        found[i] = f"{_prose(rng, 30)} {passage} {_prose(rng, 30)}"
    found |= {50: found[9], 51: found[9], 52: found[9] + " end", 60: None, 61: "", 62: " \n\t ", 63: _prose(rng, 20_000), 64: "a" * 50_000, 65: "😀 é ☃"}
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", 0.5, 7) for i, t in texts.items()], SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_passages_are_removed_as_by_brute_force(docs, texts):
    found = {r.doc_id: r for r in substring_dedup.passage_report(docs).collect()}
    first: dict[tuple, int] = {}
    for i in sorted(texts):
        words = WORD.findall(texts[i] or "")
        runs = [tuple(words[j : j + 50]) for j in range(len(words) - 49)]
        gone = {k for j, run in enumerate(runs) if first.get(run, i) < i for k in range(j, j + 50)}
        for run in runs:
            first.setdefault(run, i)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (found[i].n_words, found[i].n_removed, found[i].kept_sha256) == (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert found[21].n_removed >= 70 and found[51].n_removed == found[51].n_words


def _fingerprint(text: str | None) -> int:
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[j : j + 3]).encode(), 42) for j in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_match_all_pairs(docs, texts):
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    prints, group = {i: _fingerprint(t) for i, t in texts.items()}, {i: i for i in texts}
    for _ in texts:
        for a, b in itertools.combinations(texts, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                group[a] = group[b] = min(group[a], group[b])
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {i: (f"{prints[i]:016x}", group[i]) for i in texts}
    assert sorted(r.doc_id for r in simhash.without_near_duplicates(docs).collect()) == sorted(set(group.values()))


def test_tiles_miss_no_near_fingerprint(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    near = base ^ (np.uint64(1) << rng.integers(0, 63, 300, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 63, 300, dtype=np.uint64))
    every = np.unique(np.concatenate([base, near]))
    rows = spark.createDataFrame([(int(x),) for x in every.view(np.int64)], "fingerprint long")
    parent = {int(x): int(x) for x in every}

    def top(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    for r in simhash.near_links(rows, tile_size=4).collect():
        parent[top(r.a % 2**64)] = top(r.b % 2**64)
    for a, b in itertools.combinations(map(int, every), 2):
        if (a ^ b).bit_count() <= 3:
            assert top(a) == top(b)


def test_fixed_patterns_and_learnt_contexts(spark):
    rows = [(1, None), (2, ""), (3, "a@b.c%d@e.f x@y@z.com"), (4, "1.2.3.4.5.6.7.8 256.1.1.1"), (5, "4111 1111 1111 1111, 4111111111111112"),
            (6, "😀 +1 (017) 555-7713."), (7, "1" * 50_000), (8, "ring tel: 555-12345 now"), (9, "the 12345678 sold")]
    rows += [(100 + i, f"words tel: +1 (017) 555-{1000 + i} more") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in identifiers.identifier_report(docs).collect()}
    assert [found[i].spans for i in (1, 2, 7, 9)] == [""] * 4
    assert found[3].spans == "email:0:5,email:5:11,email:14:21" and found[4].spans == "ip:0:7,ip:8:15"
    assert found[5].spans == "card:0:19" and found[6].spans == "phone:2:19"
    assert found[8].spans == "phone:10:19" and found[8].n_phone == 0
    masked = {r.doc_id: r.text for r in identifiers.mask_identifiers(docs).collect()}
    assert masked[1] is None and masked[6] == "😀 <PHONE>." and masked[8] == "ring tel: <PHONE> now" and masked[9] == "the 12345678 sold"


def test_learnt_contexts_find_numbers_in_groups(spark):
    # All numbers are made up for the test.
    cases = {"ring tel: 030 1234 5678 now": "ring tel: <PHONE> now", "ring tel: (017) 555-7713, then": "ring tel: <PHONE> then",
             "ring tel: 030 / 12 34 56.": "ring tel: <PHONE>", "the 030 1234 5678 sold": "the 030 1234 5678 sold",
             "tel: 12 34\n030 1234": "tel: 12 34\n030 1234", "tel: 030 1234 +1 (017) 555-7713": "tel: <PHONE> <PHONE>",
             "tel: 1234, 030 5678": "tel: 1234, 030 5678", "tel: 12 34": "tel: 12 34"}
    rows = [*enumerate(cases), *((100 + i, f"words tel: +1 (017) 555-{1000 + i} more") for i in range(20))]
    masked = identifiers.mask_identifiers(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id < 100")
    assert [r.text for r in masked.orderBy("doc_id").collect()] == list(cases.values())


def test_quality_of_held_out_documents(spark):
    rng = random.Random(11)
    good = {i: _prose(rng, 120) for i in range(300)}
    bad = {i: re.sub(r" ", "### ", _prose(rng, 120)) if i % 2 else _prose(rng, 4) * 40 for i in range(300, 400)}
    docs = spark.createDataFrame([*good.items(), *bad.items(), (1000, None), (1001, "")], "doc_id long, text string")
    trusted = docs.where("doc_id < 150").select("doc_id")
    found = {r.doc_id: r for r in quality.score_documents(docs, trusted).collect()}
    right = sum(found[i].predicted == 1 for i in range(150, 300)) + sum(found[i].predicted == 0 for i in bad)
    assert right >= 0.95 * 250 and 0 <= found[1000].score == found[1001].score <= 1
    assert {r.score for r in quality.score_documents(docs, trusted.limit(0)).collect()} == {0.5}
    rules = {r.doc_id: r for r in ngram_rules.apply_rules(docs, trusted).collect()}
    assert all(rules[i].kept for i in good) and not any(rules[i].kept for i in [*bad, 1000, 1001])


def test_every_trusted_document_counts(spark):
    docs = spark.range(20_100).selectExpr("id AS doc_id", "concat('page ', id) AS text")
    assert not ngram_rules.ngram_ratios(docs, docs).any()  # trusted text is all text


def test_rule_counts(docs, texts):
    found = {r.doc_id: r for r in ngram_rules.apply_rules(docs, docs.limit(0)).collect()}
    for i, text in texts.items():
        words = WORD.findall(text or "")
        runs = list(zip(words, words[1:], words[2:]))
        twice = {run for run in runs if i != 63 and runs.count(run) > 1}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        expect = (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert (found[i].n_words, found[i].word_chars, found[i].n_dup_lines) == expect
        if i != 63:
            assert found[i].n_repeat_words == len({j + k for j, run in enumerate(runs) if run in twice for k in range(3)})


def test_fingerprints_show_equality_and_place_edits(docs, texts):
    found = {r.doc_id: r.fingerprint for r in merkle.with_fingerprints(docs).collect()}
    assert len(set(found.values())) == len({t or "" for t in texts.values()})
    old = "\n".join(f"Paragraph {i} tells a story of its own." for i in range(20))
    a, b = (merkle.fingerprint_texts(pa.array([old, old.replace(" 7 tells", " 7 told")])))
    assert merkle.changed_paragraphs(a, b) == [7] and 0.8 < merkle.likeness(a, b) < 1 == merkle.likeness(a, a)


def test_edited_texts_take_the_next_document(docs, texts):
    found = {r.doc_id: r for r in merkle.edit_report(docs).collect()}
    ids = sorted(texts, reverse=True)
    for i, following in zip(ids, ids[1:] + ids[:1], strict=True):
        text, part = texts[i] or "", len(texts[i] or "") // 3
        assert found[i].edited_sha256 == hashlib.sha256((text[: len(text) - part] + (texts[following] or "")[:part]).encode()).hexdigest()


def test_packed_sequences_hold_every_token_once(docs, texts):
    placed = packing.pack_documents(docs, capacity=64)
    own = Tokenizer.from_str(packing.read_tokenizer())
    rows = {(r.doc_id, r.start): r for r in placed.collect()}
    sequences = {r.sequence_id: r.ids for r in packing.sequence_ids(docs, placed, capacity=64).collect()}
    total = 0
    for i, text in texts.items():
        ids = [*own.encode(text or "", add_special_tokens=False).ids, 0]
        total += len(ids)
        for at in range(0, len(ids), 64):
            r = rows[i, at]
            assert sequences[r.sequence_id][r.offset : r.offset + r.length] == ids[at : at + 64]
    assert sum(map(len, sequences.values())) == total and max(map(len, sequences.values())) <= 64
    assert len(sequences) <= 1.02 * total / 64 + 1


@pytest.mark.parametrize("page", ["<div><p>word " * 50_000, "<b>" * 50_000 + "<p>word</i>" * 50_000, "<a>" * 50_000 + "word</b>" * 50_000])
def test_deeply_nested_pages_take_no_longer_than_flat_ones(page):
    started = time.monotonic()
    assert html_text.leaf_blocks(page)[-1].text.startswith("word")
    assert time.monotonic() - started < 60


def test_ids_of_words_with_other_white_space():
    """One encoder, many made-up texts with spaces that end words for the tokenizer but not for a split at blanks."""
    own = packing.read_tokenizer()
    encoder, tokenizer, rng = packing.WordEncoder(own), Tokenizer.from_str(own), random.Random(2)
    parts = [*"aÉ1.\u00a0\u00a0\u3000\u2028\u2009\x85\u200b\x1c\u0301", "ber", "'s", "😀", "<|endoftext|>", "ﬁ"]
    for _ in range(5000):
        text = "".join("".join(rng.choices(parts, k=rng.randint(1, 5))) + rng.choice([" ", "\n", "\u00a0"]) for _ in range(rng.randint(0, 20)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_sentencepiece_ids_and_round_trip(docs, texts):
    model = sentencepiece_codec.read_model()
    given = sentencepiece.SentencePieceProcessor(model_proto=model)
    for r in sentencepiece_codec.encode_documents(docs, model).collect():
        assert r.ids == given.encode(texts[r.doc_id] or "") and r.decoded == (texts[r.doc_id] or "")


def test_best_segmentation_matches_all_segmentations():
    codec = sentencepiece_codec.Codec(sentencepiece_codec.read_model())
    codec.by_merges = False
    scores = {p: s for p, s in zip(codec.pieces, codec._scores)}

    def best(word: str) -> float:
        cuts = itertools.chain.from_iterable(itertools.combinations(range(1, len(word)), k) for k in range(len(word)))
        parts = ([word[a:b] for a, b in itertools.pairwise([0, *c, len(word)])] for c in cuts)
        return max(sum(scores.get(p, -np.inf) for p in x) for x in parts)

    for word in ("the", "reason", "stations"):
        ids = np.frombuffer(codec.encode([word])[0], "<u4")
        assert sum(codec._scores[ids]) == best("▁" + word)


PAGE = """<title>Site</title><script>var a="</p>"</script><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>A &amp; B</h1><p>First   part of the
story.<p>Second part, left open.<form><label>E-mail</label></form><section class="comments"><p>Nice words, thank you.</p></section></article><footer>&copy; us"""


def test_main_text_of_pages(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "v", ""), (4, "w", "<nav><a>x</a></nav>"), (1, "u", PAGE)]
    found = html_text.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), labelled_pages.default_model()).collect()
    assert sorted((r.page_id, r.text) for r in found) == [(1, "A & B\nFirst part of the story.\nSecond part, left open.")] * 2 + [(2, ""), (3, ""), (4, "")]
    unseen = labelled_pages.labelled_pages(200, seed=99)
    wrong = [a != b for leaves, labels in unseen for a, b in zip(labelled_pages.default_model().labels(leaves), labels, strict=True)]
    assert sum(wrong) < 0.04 * len(wrong)


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a", "same é"), (2, "http://b", "same é"), (3, None, None), (4, "http://c\r\nX: y", ""), (5, "http://d", "x" * 300_000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.archive_report(frame, str(tmp_path / "w")).collect()}
    digest = {i: base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode() for i, _, h in pages}
    assert {i: (r.payload_bytes, r.payload_digest, r.refers_to) for i, r in found.items()} == {
        i: (len((h or "").encode()), digest[i], {1: 2, 3: 4}.get(i)) for i, _, h in pages}
    records = spark.read.format("warc").load(str(tmp_path / "w"))
    assert records.where("record_type = 'revisit'").count() == 2
    assert {bytes(r.payload).decode() for r in records.where("record_type = 'response'").collect()} == {"same é", "", "x" * 300_000}


def test_archive_report_reads_the_payloads(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a.example/", "<p>whole page</p>")], "page_id long, url string, html string")
    report = warc.archive_report(pages, str(tmp_path))
    (archive,) = [p for p in tmp_path.glob("*.warc.gz") if p.stat().st_size]
    # The payload is cut on purpose, under headers that still describe the whole one.
    (row,) = spark.read.format("warc").load(str(tmp_path)).collect()
    archive.write_bytes(warc._member(warc.record_bytes(row.asDict() | {"payload": b"<p>whole"})))
    found = report.first()
    assert (found.payload_bytes, found.payload_digest) == (8, warc.payload_digest(b"<p>whole"))


def test_empty_tables_give_empty_results(spark, empty):
    ids = empty.select("doc_id")
    for found in (substring_dedup.passage_report(empty), simhash.near_duplicate_groups(empty), identifiers.identifier_report(empty),
                  quality.score_documents(empty, ids), ngram_rules.apply_rules(empty, ids), merkle.edit_report(empty), packing.pack_documents(empty),
                  identifiers.mask_identifiers(empty), sentencepiece_codec.encode_documents(empty, sentencepiece_codec.read_model())):
        assert found.count() == 0
