"""Grading documents by ordinal regression on rated examples.

Ratings are ordered grades 0 < 1 < ... < K. A cumulative-link (proportional
odds) model shares one weight vector among all grades and separates them by
ordered thresholds: ``P(grade >= k) = sigmoid(score - threshold_k)``. A score is
the sum of the weights of the document's features, hashed into a fixed table:

* each word, without its outer punctuation, and its first four and five letters
  (so compounds and inflections share what their stem says);
* how large a share of the text's words have an odd form (capitals only,
  trailing symbols, no letters) and how often words repeat, in steps.

The model is fitted on a bounded number of rated documents, chosen by a hash of
their id. Only their feature numbers leave the executors. Features seen in few
of them are dropped, so a document is not judged by the names it holds.
"""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

# Features and scores are computed in Python tasks; the code is shipped with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUCKETS = 1 << 18
CACHED_WORDS = 300_000
STEMS = (4, 5)
EDGES = re.compile(r"^[\W_]+|[\W_]+$")
RESULT = "expected_grade double, tail_probability double"


def word_features(word: str) -> tuple[int, ...]:
    """Feature numbers of one word: itself and its stems."""
    core = EDGES.sub("", word).lower()
    names = [f"w{core}"] + [f"{n}{core[:n]}" for n in STEMS if len(core) >= n]
    return tuple(crc32(n.encode()) % BUCKETS for n in names) if core else ()


def form_features(words: list[str], distinct: int) -> tuple[int, ...]:
    """Feature numbers of a text's form, from its words and how many differ."""
    total = len(words)
    shares = {
        "capitals": sum(w.isupper() and len(w) > 1 for w in words) / total,
        "symbols": sum(not w[-2:].isalnum() and not w[-2:-1].isalnum() and len(w) > 1 for w in words) / total,
        "letterless": sum(not w[0].isalnum() and not w[-1].isalnum() for w in words) / total,
        "repeats": sum(a == b for a, b in zip(words, words[1:])) / total,
        "variety": distinct / total,
    }
    names = [f"{name}{math.ceil(share * 10)}" for name, share in shares.items()]
    return tuple(crc32(f"form {n}".encode()) % BUCKETS for n in names)


def text_features(text: str | None) -> np.ndarray:
    """All feature numbers of a text, each once; empty without words."""
    words = text.split() if text else []
    if not words:
        return np.empty(0, np.int32)
    distinct = set(words)
    found = set(form_features(words, len(distinct)))
    for word in distinct:
        found.update(word_features(word))
    return np.array(sorted(found), np.int32)


@dataclass
class GradeModel:
    """Weights by feature number, and the ascending thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """``P(grade >= k)`` for k = 1..K, one row per score."""
        return 1 / (1 + np.exp(-np.clip(scores[:, None] - self.thresholds, -500, 500)))


def fit(features: list[np.ndarray], grades: np.ndarray, top: int, min_documents: int = 5, steps: int = 2400,
        rate: float = 0.1, penalty: float = 1e-3) -> GradeModel:
    """Fit a model for grades 0..``top`` by gradient descent with per-weight
    step sizes on the likelihood of the given grades.

    With no examples every probability is one half; with a single grade the
    thresholds move to its side.
    """
    counts = np.bincount(grades, minlength=top + 1) + 0.5
    tail = 1 - np.cumsum(counts)[:-1] / counts.sum()
    thresholds = -np.log(tail / (1 - tail)) if len(grades) else np.zeros(top)
    if not len(grades):
        return GradeModel(np.zeros(BUCKETS), thresholds)
    seen = np.bincount(np.concatenate(features), minlength=BUCKETS)
    used = np.flatnonzero(seen >= min_documents)
    features = [np.searchsorted(used, f[seen[f] >= min_documents]) for f in features]
    weights = np.zeros(len(used))
    rng = np.random.default_rng(0)
    squares, threshold_squares = np.full(len(used), 1e-8), np.full(top, 1e-8)
    parts = max(1, len(grades) // 100)
    for _ in range(-(-steps // parts)):
        order = rng.permutation(len(grades))
        for part in np.array_split(order, parts):
            rows = [features[i] for i in part]
            at = np.concatenate(rows)
            row = np.repeat(np.arange(len(part)), [len(r) for r in rows])
            score = np.bincount(row, weights[at], minlength=len(part))
            cumulative = GradeModel(weights, thresholds).probabilities(score)
            bounds = np.hstack([np.ones((len(part), 1)), cumulative, np.zeros((len(part), 1))])
            slopes = bounds * (1 - bounds)
            grade, here = grades[part], np.arange(len(part))
            upper, lower = slopes[here, grade], slopes[here, grade + 1]
            likelihood = np.maximum(bounds[here, grade] - bounds[here, grade + 1], 1e-9)
            step = (upper - lower) / likelihood / len(part)  # d log-likelihood / d score
            push = np.bincount(at, step[row], minlength=len(used)) - penalty * weights
            squares += push ** 2
            weights += rate * push / np.sqrt(squares)
            shift = np.zeros(top + 2)
            np.add.at(shift, grade, -upper / likelihood / len(part))
            np.add.at(shift, grade + 1, lower / likelihood / len(part))
            threshold_squares += shift[1:-1] ** 2
            thresholds = np.maximum.accumulate(thresholds + rate * shift[1:-1] / np.sqrt(threshold_squares))
    table = np.zeros(BUCKETS)
    table[used] = weights
    return GradeModel(table, thresholds)


def sampled_features(docs: DataFrame, ratings: DataFrame, max_rated: int, id_col: str, text_col: str) -> DataFrame:
    """``features (int32 bytes), grade`` of at most ``max_rated`` rated documents.

    The chosen ratings are few by construction, so they are broadcast and the
    documents are read once without a shuffle.
    """
    chosen = (ratings.select(F.col(id_col).alias("_rated"), F.col("grade").cast("int").alias("_grade"))
                     .filter(F.col("_rated").isNotNull() & (F.col("_grade") >= 0))
                     .orderBy(F.xxhash64("_rated"), "_rated", "_grade").limit(max_rated))

    @F.pandas_udf("binary")
    def numbers(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t).tobytes() for t in texts], dtype=object)

    return (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
                .join(F.broadcast(chosen), F.col("_id") == F.col("_rated"))
                .select(numbers("_text").alias("features"), F.col("_grade").alias("grade")))


def train(docs: DataFrame, ratings: DataFrame, top: int, max_rated: int = 12_000,
          id_col: str = "doc_id", text_col: str = "text") -> GradeModel:
    """Fit a model on at most ``max_rated`` of the documents that ``ratings
    (<id_col>, grade)`` grade from 0 to ``top``; NULL grades are left out."""
    rows = sampled_features(docs, ratings.filter(F.col("grade") <= top), max_rated, id_col, text_col).toPandas()
    rows = rows.sort_values(["grade", "features"])  # the order in which tasks end must not matter
    return fit([np.frombuffer(f, np.int32) for f in rows["features"]], rows["grade"].to_numpy(np.int64), top)


def grade_column(text: Column, model: GradeModel, good: int) -> Column:
    """Struct ``expected_grade, tail_probability`` of a text column, the latter
    being ``P(grade >= good)``."""
    used = np.flatnonzero(model.weights)
    numbers, values, thresholds = used.astype(np.int32), model.weights[used], model.thresholds

    @F.pandas_udf(RESULT)
    def graded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = np.zeros(BUCKETS)
        table[numbers] = values
        weights = table.tolist()
        scorer = GradeModel(table, thresholds)
        known: dict[str, tuple[int, ...]] = {}
        for texts in batches:
            scores = np.zeros(len(texts))
            for row, text in enumerate(texts):
                words = text.split() if text else []
                if not words:
                    continue
                distinct = set(words)
                found = set(form_features(words, len(distinct)))
                for word in distinct:
                    numbered = known.get(word)
                    if numbered is None:
                        # words whose features all weigh nothing need no place in the sum
                        numbered = tuple(n for n in word_features(word) if weights[n])
                        if len(known) >= CACHED_WORDS:
                            known.clear()
                        known[word] = numbered
                    if numbered:
                        found.update(numbered)
                scores[row] = sum([weights[n] for n in found])
            tail = scorer.probabilities(scores)
            yield pd.DataFrame({"expected_grade": tail.sum(axis=1), "tail_probability": tail[:, good - 1]})

    return graded(text)


def document_ratings(labels: DataFrame) -> DataFrame:
    """``doc_id, grade`` from quality and toxicity labels: 0 toxic, 1 poor, 2
    good. Rows lacking a label count by the other; lacking both, not at all."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1)
                         .when(F.col("quality") == 1, 2).alias("grade"))


def graded_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` with ``grade``, a struct of the expected grade (0 to 2), the
    probability of the good grade, and ``kept``: whether it reaches ``threshold``.

    A text without words is graded by the thresholds alone. An existing column
    ``grade`` is replaced; others are kept.
    """
    model = train(docs, document_ratings(labels), top=2)
    graded = docs.withColumn("grade", grade_column(F.col("text"), model, good=2))
    return graded.withColumn("grade", F.col("grade").withField("kept", F.col("grade.tail_probability") >= threshold))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade and probability of being good of every stored document,
    and whether it is selected."""
    graded = graded_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return graded.select("doc_id", "grade.*")
