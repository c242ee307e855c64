"""Whitening: factors, components and whole results against plain numpy."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tidemark.llm import whitening


@pytest.mark.parametrize("size, rank", [(1, 1), (5, 5), (8, 3), (40, 39), (3, 0)])
def test_factor_and_rotation_give_the_eigenvalues(size, rank):
    rng = np.random.default_rng(size)
    half = rng.normal(size=(size, rank)) * 10.0 ** rng.uniform(-3, 3, rank)
    matrix = half @ half.T
    factor = whitening.pivoted_factor(matrix)
    assert factor.shape == (size, rank)
    assert np.allclose(factor @ factor.T, matrix, rtol=0, atol=1e-12 * (1 + abs(matrix).max()))
    rotated = whitening.orthogonal_columns(factor)
    products = rotated.T @ rotated
    values = np.sort(np.diag(products))[::-1]
    assert np.allclose(values, np.sort(np.linalg.svd(half, compute_uv=False))[::-1] ** 2, rtol=1e-7)
    norms = np.sqrt(np.diag(products))
    assert rank == 0 or np.abs(products / np.outer(norms, norms) - np.eye(rank)).max() < 1e-12


def test_whole_results_equal_plain_numpy(spark):
    rng = random.Random(4)
    good = [[rng.gauss(0, i + 1) + 5 for i in range(6)] + [2.0] for _ in range(150)]
    good += [good[0]] * 3
    odd = [None, [], [None] * 7, [math.nan] + [1.0] * 6, [math.inf] * 7, [1.0] * 6, [1e30] * 7]
    docs = spark.createDataFrame([(i, v, 1) for i, v in enumerate(good + odd)],
                                 "vec_id bigint, embedding array<double>, component int")
    rows = whitening.whitened_embeddings(docs).collect()
    x = np.floor(np.array(good) * 64).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(rows) == n * 6 and {r.n for r in rows} == {n}
    assert max(r.identity_error for r in rows) < 1e-9
    for k in range(6):
        value, vector = values[-1 - k], vectors[:, -1 - k]
        found = {r.vec_id: r for r in rows if r.component == k + 1}
        got = np.array([found[i].whitened for i in range(n)])
        want = centred @ vector / math.sqrt(value)
        assert min(abs(got - want).max(), abs(got + want).max()) < 1e-7
        assert math.isclose(found[0].explained, value / values.sum(), rel_tol=1e-9)
        assert [found[i].deviation for i in range(n)] == [sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums)) for v in x]


def test_too_few_vectors(spark):
    docs = spark.createDataFrame([(1, [1.0, 2.0])], "vec_id bigint, embedding array<float>")
    assert whitening.whitened_embeddings(docs).count() == 0
    assert whitening.whitened_embeddings(docs.limit(0)).count() == 0
