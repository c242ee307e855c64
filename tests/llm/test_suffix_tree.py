"""Language-model scores: base scores by a plain count, better held-out scores,
states where the next word depends on the last ones, probabilities that add up."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from tidemark.llm import suffix_tree
from tidemark.sources.tables import new_folder


def test_scores_against_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "FREQUENT_WORDS", 20)
    rng = random.Random(9)
    stems = ["ka", "lo", "mi", "ter", "san", "qu", "É"]
    texts = [None, "", " \n", "Once UPON a\x0btime", "z" * 30_000, "same same"]
    texts += [" ".join("".join(rng.choices(stems, k=rng.randint(1, 5))) for _ in range(rng.randint(1, 60)))
              for _ in range(400)]
    docs = spark.createDataFrame([(i, t, i % 5 > 0, 1) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, train boolean, n int")
    got = {r.doc_id: r for r in suffix_tree.scores(docs, F.col("train"), new_folder(spark, "test")).collect()}
    words = [(t or "").encode().lower().split() for t in texts]
    counts = Counter(w for i, ws in enumerate(words) if i % 5 for w in [*ws, None])
    total, kinds = sum(counts.values()), len(counts)
    assert set(got) == set(range(len(texts)))
    for i, ws in enumerate(words):
        tokens = [*ws, None]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in tokens)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (
            len(tokens), sum(counts[w] > 0 for w in tokens), total)
    held = [r for i, r in got.items() if i % 5 == 0 and i > 5]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_states_and_next_words(spark):
    rng = random.Random(4)
    passage = "one two three two four five six seven"
    texts = [" ".join([*rng.choices("abcdefgh", k=12), *([passage] if i % 3 else []), *rng.choices("abcdefgh", k=6)])
             for i in range(300)] + ["", None]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    counts = Counter(w for t in texts for w in (t or "").encode().split())
    totals = suffix_tree.Totals(len(texts), sum(counts.values()), len(counts), 0, 0)
    numbers = {w: i for i, w in enumerate(counts)}
    docs = docs.select(suffix_tree.numbered(F.col("text"), numbers).alias("t")).select("t.*")
    tree = suffix_tree.grown_tree(docs, list(counts.values()), totals, new_folder(spark, "test"), 2, 0.0, 4.0)
    names = {i: w.decode() for w, i in numbers.items()} | {suffix_tree.START: "^", suffix_tree.END: "$"}
    mask = 2 ** suffix_tree.BITS - 1

    found = suffix_tree.continuation_counts(docs, suffix_tree.SuffixTree(tree.chances)).collect()
    plain = Counter(pair for t in texts for ws in [["^", *(t or "").split(), "$"]] for pair in zip(ws, ws[1:]))
    assert {(names[r.context & mask], names[r.next]): r.n for r in found if r.next != suffix_tree.ALL} == plain
    assert {names[r.context & mask]: r.n for r in found if r.next == suffix_tree.ALL} == {
        "^": len(texts)} | {w.decode(): n for w, n in counts.items()}

    states = {names[s & mask] for s in tree.levels[0].states}
    assert set(passage.split()[:-1]) <= states
    # only after "two" does the next word depend on the one before
    longer = [(names[s & mask], names[tree.levels[0].states[s >> suffix_tree.BITS] & mask]) for s in tree.levels[1].states]
    assert set(longer) == {("one", "two"), ("three", "two")}
    every = np.array([*numbers.values(), suffix_tree.END])
    for length, level in enumerate(tree.levels, 1):
        for state in range(len(level.states)):
            assert tree.after(np.full(len(every), state), every, length).sum() == pytest.approx(
                sum(totals.chance(n) for n in [*counts.values(), len(texts)]), abs=0.02)

    tokens = [suffix_tree.START, *(numbers[w.encode()] for w in passage.split()), suffix_tree.END]
    likely = tree.probabilities(np.array(tokens))
    assert (likely[2:9] > 0.9).all() and likely[1] < 0.1


def test_rare_passages_of_rare_words(spark, monkeypatch):
    """Neither the number of words in the tree nor its least share hides what a
    text shares with one other."""
    monkeypatch.setattr(suffix_tree, "FREQUENT_WORDS", 5)
    monkeypatch.setattr(suffix_tree, "PART_TOKENS", 2_000)
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randint(0, 400)}" for _ in range(40)) for _ in range(500)]
    texts += texts[:20]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    scored = suffix_tree.scores(docs, F.lit(True), new_folder(spark, "test"), min_share=0.01).collect()
    score = {r.doc_id: r.score / r.n_tokens for r in scored}
    assert len(score) == len(texts)
    twice = [score[i] for i in (*range(20), *range(500, 520))]
    assert min(twice) > max(score[i] for i in range(20, 500)) + 0.2


def test_sequence_counts_over_parts(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abcdefghijkl", k=rng.randint(0, 30))) for _ in range(300)]
    rows = spark.createDataFrame([(i % 7, i % 4 > 0, t) for i, t in enumerate(texts)], "part bigint, training boolean, text string")
    rows = rows.select("part", "training", suffix_tree.numbered(F.col("text"), {b"a": 0, b"b": 1}).alias("t")).select(
        "part", "training", "t.*").cache()
    first = suffix_tree.sequence_counts(rows, None, 7).withColumn("step", F.lit(0)).cache()
    both = first.unionByName(suffix_tree.sequence_counts(rows, first, 7).withColumn("step", F.lit(1))).toArrow()
    words = [["^", *t.split(), "$"] for t in texts]
    plain = Counter(tuple(ws[i:i + n]) for t, ws in enumerate(words) if t % 4 for n in (2, 3, 4) for i in range(len(ws) - n + 1))
    tables = rows.toArrow()
    for p in range(7):
        part = suffix_tree.Part(tables.filter(pc.field("part") == p), both.filter(pc.field("part") == p))
        flat = [w for t in range(p, len(texts), 7) for w in words[t]]
        for i, place in enumerate(part.place):
            for n in range(2, min(4, place + 1) + 1):
                expected = plain[tuple(flat[i - n + 1:i + 1])]
                # a sequence after one that is not repeated is never looked at
                if n == 2 or plain[tuple(flat[i - n + 1:i])] > 1:
                    assert part.counts[n - 1][i] == expected


def test_memory_of_a_part(spark):
    rng = random.Random(6)
    rows = [(0, i % 9 > 0, " ".join(f"w{rng.randint(0, 5000)}" for _ in range(1000))) for i in range(300)]
    texts = spark.createDataFrame(rows, "part bigint, training boolean, text string")
    texts = texts.select("part", "training", suffix_tree.numbered(F.col("text"), {b"w1": 0}).alias("t")).select(
        "part", "training", "t.*").toArrow()
    tracemalloc.start()
    part = suffix_tree.Part(texts)
    held, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(part.tokens) == 300 * 1002
    assert held / len(part.tokens) < 80 and peak / len(part.tokens) < 100


def test_words_of_texts(monkeypatch):
    monkeypatch.setattr(suffix_tree, "SLICE_BYTES", 16)
    texts = [None, "", " ", "Ab\x0bcD", "e", "f ", " g", "\tÉ\u00a0É\x1cZ \r\n\x0c h", None, "i" * 50, "j k"] * 2
    column = pa.array([None if t is None else t.encode() for t in texts], pa.binary())[3:]
    found = [[w.as_py() for w in words] for words in map(lambda s: suffix_tree.split_words(s)[0], suffix_tree.text_slices(column))]
    sizes = np.concatenate([suffix_tree.split_words(s)[1] for s in suffix_tree.text_slices(column)])
    plain = [(t or "").encode().lower().split() for t in texts[3:]]
    assert len(found) > 3 and sum(found, []) == sum(plain, []) and sizes.tolist() == [len(ws) for ws in plain]


def test_empty_table_and_no_training(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    assert suffix_tree.scores(docs.limit(0), F.lit(True), new_folder(spark, "test")).count() == 0
    row = suffix_tree.scores(docs, F.lit(None).cast("boolean"), new_folder(spark, "test")).first()
    assert (row.n_known, row.train_tokens) == (0, 0) and row.score < 0
