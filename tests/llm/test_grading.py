"""Ordinal grading: held-out accuracy on made-up texts, and odd rows."""

from __future__ import annotations

import random

import numpy as np

from tidemark.llm import grading


def made_up_documents(n, seed):
    """Prose with a grade: 0 holds a word of the family 'grum...', 1 is written
    in capitals, 2 is plain. Invented for this test."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeiouklmnprst", k=rng.randint(2, 7))) for _ in range(400)]
    rows = []
    for i in range(n):
        grade = rng.choice((0, 1, 2, 2, 2))
        text = rng.choices(words, k=rng.randint(20, 200))
        if grade == 0:
            text.insert(rng.randrange(len(text)), "grumb" + rng.choice(("le", "ling", "ler.", "ly,")))
        if grade == 1:
            text = [w.upper() for w in text]
        rows.append((i, " ".join(text), grade))
    return rows


def test_held_out_documents_are_graded_right(spark):
    rows = made_up_documents(1500, 2)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id bigint, text string, grade string")
    labels = spark.createDataFrame([(i, int(g > 1), int(g < 1)) for i, _, g in rows if i < 1000],
                                   "doc_id bigint, quality int, toxic int")
    got = {r.doc_id: r.grade for r in grading.graded_documents(docs, labels).collect() if r.doc_id >= 1000}
    truth = {i: g for i, _, g in rows if i >= 1000}
    assert np.mean([got[i].kept == (g == 2) for i, g in truth.items()]) > 0.97
    mean = [np.mean([got[i].expected_grade for i, g in truth.items() if g == k]) for k in range(3)]
    assert mean[0] < mean[1] < mean[2]


def test_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, " \n", "c"), (4, "word " * 300_000, "d"),
                                  (5, "?!", None)], "doc_id bigint, text string, _text string")
    labels = spark.createDataFrame([(1, None, None), (2, 1, None), (9, 0, 1), (4, 0, 0)],
                                   "doc_id bigint, quality int, toxic int")
    for ratings in (labels, labels.limit(0)):
        rows = grading.graded_documents(docs, ratings).collect()
        assert sorted(r.doc_id for r in rows) == [1, 2, 3, 4, 5]
        assert all(0 <= r.grade.tail_probability <= 1 and r.grade.kept is not None for r in rows)
    assert grading.graded_documents(docs.limit(0), labels).count() == 0


def test_the_sample_of_ratings_is_bounded(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(50)], "doc_id bigint, text string")
    ratings = docs.selectExpr("doc_id", "1 AS grade")
    assert grading.sampled_features(docs, ratings, 20, "doc_id", "text").count() == 20
