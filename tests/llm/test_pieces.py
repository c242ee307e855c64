"""Piece sampling: exact round trips, repeatable draws, the right distribution."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import pieces

TEXTS = [None, "", " ", "   a  b\n\n\tc ", "Grüße, 世界! 🦊", "▁ ▁▁x", "<0x41></s><s>", "a" * 50_000,
         "no-break space \x00 end", "le " * 30_000, "plain words in a plain sentence"]


def test_round_trips_are_lossless_and_repeatable(spark):
    rng = random.Random(6)
    texts = TEXTS + ["".join(rng.choices("ab é\n▁ß漢", k=rng.randint(1, 60))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, pieces int")
    first = {r.doc_id: r for r in pieces.encoded(docs).collect()}
    again = {r.doc_id: r for r in pieces.encoded(docs.repartition(5)).collect()}
    assert all(r.lossless for r in first.values()) and len(first) == len(texts)
    assert {i: r.n_pieces for i, r in first.items()} == {i: r.n_pieces for i, r in again.items()}
    assert first[0].pieces is None and first[1].pieces == [] and first[0].n_pieces == 0
    assert pieces.encoded(docs.limit(0)).count() == 0


def test_draws_do_not_depend_on_the_other_texts():
    segmenter = pieces.Segmenter(*pieces.read_pieces(pieces.default_model()), 1.0)
    texts = ["a plain sentence with unusual plainness", "x 漢 \n▁ " + "long" * 20, "", "other words in between"]
    together = segmenter.sample(texts * 10, list(range(40)))
    for i, ids in enumerate(together):
        assert segmenter.sample([texts[i % 4]], [i])[0].tolist() == ids.tolist()


def test_segmentations_come_as_often_as_their_weights_say():
    vocabulary = {"a": 0, "b": 1, "ab": 2, "ba": 3, "aba": 4}
    logs = [math.log(p) for p in (0.3, 0.2, 0.2, 0.1, 0.05)] + [math.log(0.01)] * 256
    segmenter = pieces.Segmenter(vocabulary, list(range(5, 261)), logs, 1.0)
    weights = {(0, 1, 0): 0.018, (2, 0): 0.06, (0, 3): 0.03, (4,): 0.05}
    rng = random.Random(1)
    for drawn in ([tuple(i.tolist()) for i in segmenter.sample(["aba"] * 20_000, list(range(20_000)))],
                  [tuple(segmenter.alone("aba", rng.random)) for _ in range(20_000)]):
        seen = Counter(drawn)
        assert set(seen) == set(weights)
        for ids, weight in weights.items():
            assert abs(seen[ids] / 20_000 - weight / sum(weights.values())) < 0.015


def test_long_texts_are_drawn_in_parts_and_decode(spark):
    rng = random.Random(3)
    # made up for the test: more words than one part holds, and one endless word
    texts = [" ".join(f"w{rng.randrange(10**9)}" for _ in range(pieces.PART_CHARS // 5)), "漢字かな" * 20_000, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = pieces.encoded(docs)
    assert [r.lossless for r in found.collect()] == [True] * 3
    decoded = found.select("doc_id", pieces.text_column(F.col("pieces"), pieces.default_model()).alias("text"))
    assert {r.doc_id: r.text for r in decoded.collect()} == dict(enumerate(texts))
    segmenter = pieces.Segmenter(*pieces.read_pieces(pieces.default_model()), 2.0)
    alone = segmenter.sample(["short text", texts[0]], ["5", "0"])[1]
    assert alone.tolist() == found.filter("doc_id = 0").first().pieces


def test_wrong_pieces_do_not_spell_a_text():
    table = [b"a", b"b", "é".encode()]
    assert pieces.spells(np.array([0, 2, 1]), table, "aéb")
    assert not pieces.spells(np.array([0, 2]), table, "aéb") and not pieces.spells(np.array([0, 2, 1]), table, "aé")
