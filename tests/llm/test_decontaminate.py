"""Benchmark search against plain dynamic programming."""

from __future__ import annotations

import random

from tidemark.llm import decontaminate as dec


def distance_to_any_stretch(item, text):
    row = list(range(len(item) + 1))
    best = row[-1]
    for char in text:
        before, row[0] = row[0], 0
        for i, want in enumerate(item, 1):
            before, row[i] = row[i], min(row[i] + 1, row[i - 1] + 1, before + (want != char))
        best = min(best, row[-1])
    return best


def edited(rng, text, edits):
    chars = list(text)
    for _ in range(edits):
        at = rng.randrange(len(chars))
        kind = rng.randrange(3)
        chars[at:at + (kind > 0)] = [] if kind == 1 else ["#"]
    return "".join(chars)


def test_occurrences_equal_plain_dynamic_programming(spark):
    rng = random.Random(11)

    def prose(n):
        return " ".join("".join(rng.choices("etaoin", k=rng.randint(1, 8))) for _ in range(n))

    items = [(i, prose(rng.randint(10, 40))) for i in range(12)] + [(90, None), (91, "short"), (None, prose(20))]
    docs = [(0, None), (1, ""), (2, "É" * 200), (3, prose(30_000))]
    for i in range(80):
        item = items[i % 12][1]
        docs.append((10 + i, prose(rng.randint(0, 50)) + " " + edited(rng, item, i // 5).upper()
                     + "\n" * (i % 3) + prose(rng.randint(0, 20))))
    docs.append((200, docs[12][1]))
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id bigint, text string, item_id int")
    queries = spark.createDataFrame(items, "item_id bigint, text string")
    got = {(r.doc_id, r.item_id): r.distance for r in dec.occurrences(table, queries).collect()}
    want = {}
    for doc_id, text in docs:
        for item_id, item in items[:12]:
            plain = dec.normalize(item)
            if doc_id != 3 and (d := distance_to_any_stretch(plain, dec.normalize(text))) <= int(len(plain) * 0.05):
                want[doc_id, item_id] = d
    assert len(set(want.values())) > 3
    assert got == want
    kept = {r.doc_id for r in dec.without_items(table, queries).collect()}
    assert kept == {i for i, _ in docs} - {i for i, _ in want}


def test_empty_tables_and_several_blocks(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "the quick brown fox jumps over the lazy dog")], "doc_id bigint, text string")
    none = docs.limit(0)
    items = docs.selectExpr("doc_id AS item_id", "text").unionAll(docs.selectExpr("5", "concat(text, '!')"))
    assert dec.occurrences(docs, none.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert dec.occurrences(none, items).count() == 0
    monkeypatch.setattr(dec, "BLOCK_CHARS", 10)
    assert {(r.item_id, r.distance) for r in dec.occurrences(docs, items).collect()} == {(1, 0), (5, 1)}
    assert dec.without_items(docs, items).count() == 0
