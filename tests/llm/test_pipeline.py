"""The corpus pipeline over a small folder of made-up documents, from raw texts to packed sequences."""

from __future__ import annotations

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, scratch):
    rng = random.Random(8)
    words = ["".join(rng.choice(["ta", "re", "mi", "só", "lu", "pen"]) for _ in range(rng.randint(1, 4))) for _ in range(2000)]

    def prose(n: int) -> str:
        return " ".join(rng.choice(words) for _ in range(n)) + "."

    passage = prose(70)
    texts = {i: prose(rng.randint(80, 200)) for i in range(300)}
    texts |= {i: "$$$ " + "buy now!!! " * 60 for i in range(300, 400)}  # poor texts, alike
    texts |= {400: texts[7], 401: texts[7], 402: f"{prose(60)} {passage} {prose(60)}", 403: f"{prose(90)} {passage} {prose(40)}",
              404: f"{prose(90)} write to someone@example.org {prose(20)}"}
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 300), 0) for i in range(0, 400, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        before, docs = docs, spark.read.parquet(f"{scratch}/{number}")
        assert docs.columns == before.columns
        kept.append({r.doc_id: r for r in docs.collect()})
    good, single, cleaned, masked = kept
    assert len(good.keys() & set(range(300))) >= 285 and len(good.keys() & set(range(300, 400))) <= 10
    assert 7 in single and not {400, 401} & single.keys()
    assert passage[:-1] in cleaned[402].text and passage[:-1] not in cleaned[403].text and cleaned[403].n_chars == len(cleaned[403].text)
    assert "someone@example.org" not in masked[404].text and "<EMAIL>" in masked[404].text

    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in packed} == masked.keys()
    rooms: dict[int, int] = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == rooms.get(r.sequence_id, 0)
        rooms[r.sequence_id] = r.offset + r.length
    assert max(rooms.values()) <= 2048
