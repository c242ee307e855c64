"""Whitening embeddings: uncorrelated components of unit variance.

Vectors are centred first and multiplied then, so large offsets cost no digits.
Tasks add up the products of their own vectors; Spark sums those, and only one
square matrix, of the vectors' length, reaches the driver. There a pivoted
Cholesky factor of it is found, and a one-sided Jacobi method rotates the
factor's columns until they are orthogonal. Their squared lengths are the
eigenvalues and their directions the components: the matrix is never squared or
reduced to another form, which keeps small eigenvalues accurate.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from tidemark.sources.tables import read_table

# Products are computed in Python tasks; they are shipped with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EPS = np.finfo(float).eps


def pivoted_factor(matrix: np.ndarray) -> np.ndarray:
    """``factor`` with ``factor @ factor.T == matrix``, a positive semidefinite
    matrix: lower triangular when its rows are put in the order of the pivots,
    largest first, and with as many columns as the matrix has rank."""
    size = len(matrix)
    left, factor, done = matrix.diagonal().copy(), np.zeros((size, size)), np.zeros(size, bool)
    least = 8 * size * EPS * left.max(initial=0)
    for k in range(size):
        pivot = int(np.argmax(left))
        if left[pivot] <= least:
            return factor[:, :k]
        column = (matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        column[done] = 0
        column[pivot] = np.sqrt(left[pivot])
        factor[:, k] = column
        left -= column ** 2
        done[pivot] = True
        left[done] = 0
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` times a rotation that makes its columns orthogonal.

    Each sweep rotates every pair of columns once, many pairs at a time: as in a
    tournament, one column keeps its seat and the others move round.
    """
    columns = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2)))
    seats = np.arange(columns.shape[1])
    worst = np.inf if len(seats) else 0.0
    while worst > 4 * len(factor) * EPS:
        worst = 0.0
        for _ in range(len(seats) - 1):
            a, b = seats[:len(seats) // 2], seats[:len(seats) // 2 - 1:-1]
            one, two = columns[:, a], columns[:, b]
            first, second, both = (one * one).sum(0), (two * two).sum(0), (one * two).sum(0)
            scale = np.sqrt(first * second)
            cosine = np.divide(np.abs(both), scale, out=np.zeros_like(both), where=scale > 0)
            worst = max(worst, cosine.max())
            slope = np.divide(second - first, 2 * both, out=np.zeros_like(both), where=both != 0)
            tangent = np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)) * (cosine > EPS)
            cos = 1 / np.hypot(1, tangent)
            columns[:, a], columns[:, b] = cos * (one - tangent * two), cos * (two + tangent * one)
            seats = np.concatenate((seats[:1], np.roll(seats[1:], 1)))
    return columns[:, :factor.shape[1]]


@dataclass(frozen=True)
class Whitening:
    """What turns vectors into uncorrelated components of unit variance.

    ``sums`` are the ``n`` fitted vectors' sums by dimension, exact for whole
    numbers. ``components`` has one unit vector a column, by falling
    ``variances``; ``total`` is the sum of all variances, those left out too.
    """

    n: int
    sums: list
    components: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        base = [s // self.n for s in self.sums]
        return vectors - np.array(base, float) - np.array([(s - b * self.n) / self.n for s, b in zip(self.sums, base)])

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.components / np.sqrt(self.variances)


def _matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    """The batch's last column of lists as rows."""
    return batch.column(batch.num_columns - 1).flatten().to_numpy().astype(float).reshape(-1, size)


def scatter(vectors: DataFrame, vector_col: str, size: int, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum, over all vectors of length ``size``, of each changed vector times
    itself as a matrix."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            rows = change(_matrix(batch, size))
            total = rows.T @ rows + (0 if total is None else total)
        if total is not None:
            above = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()) for i in above] + [pa.array(total[above])],
                                             names=["i", "j", "product"])

    cells = vectors.select(vector_col).mapInArrow(products, "i int, j int, product double")
    found = cells.groupBy("i", "j").agg(F.sum("product").alias("product")).toPandas()
    width = int(found.j.max()) + 1 if len(found) else 0
    matrix = np.zeros((width, width))
    matrix[found.i, found.j] = matrix[found.j, found.i] = found["product"]
    return matrix


def fitted(vectors: DataFrame, vector_col: str, size: int, components: int = 32) -> Whitening:
    """Fit a whitening to ``vectors``, all of length ``size`` and without NULL or
    non-finite entries. Directions without variance give no component; so no
    vectors, and copies of one, give none at all."""
    sums = vectors.select(F.posexplode(vector_col)).groupBy("pos").agg(
        F.sum("col").alias("sum"), F.count("col").alias("n")).orderBy("pos").collect()
    if not sums:
        return Whitening(0, [], np.zeros((size, 0)), np.zeros(0), 0.0)
    start = Whitening(sums[0].n, [r["sum"] for r in sums], np.zeros((size, 0)), np.zeros(0), 0.0)
    covariance = scatter(vectors, vector_col, size, start.centred) / start.n
    rotated = orthogonal_columns(pivoted_factor(covariance))
    variances = (rotated ** 2).sum(0)
    order = np.argsort(-variances, kind="stable")[:components]
    return Whitening(start.n, start.sums, rotated[:, order] / np.sqrt(variances[order]), variances[order],
                     float(covariance.trace()))


def whitened(vectors: DataFrame, vector_col: str, fit: Whitening) -> DataFrame:
    """One row per vector and component: the other columns of ``vectors``,
    ``component`` (from 1), ``whitened`` and ``explained``, the component's share
    of all variance."""
    kept = [c for c in vectors.columns if c != vector_col]
    width, size = len(fit.variances), len(fit.components)
    added = [StructField("component", IntegerType()), StructField("whitened", DoubleType()),
             StructField("explained", DoubleType())]
    schema = StructType([vectors.schema[c] for c in kept] + added)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, rows = fit.whitened(_matrix(batch, size)), batch.num_rows
            each = pa.array(np.repeat(np.arange(rows), width))
            yield pa.RecordBatch.from_arrays(
                [batch.column(i).take(each) for i in range(len(kept))] +
                [pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), rows)), pa.array(values.ravel()),
                 pa.array(np.tile(fit.variances / (fit.total or 1), rows))], names=schema.names)

    return vectors.select(*kept, vector_col).mapInArrow(project, schema)


def identity_error(vectors: DataFrame, vector_col: str, fit: Whitening) -> float:
    """How far the whitened vectors' covariance is from the identity: its largest
    absolute difference in any entry, measured on the vectors themselves."""
    if not len(fit.variances):
        return 0.0
    covariance = scatter(vectors, vector_col, len(fit.components), fit.whitened) / fit.n
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def usual_size(vectors: DataFrame, vector_col: str) -> int:
    """The length that most vectors have, the greater one of equally common."""
    sizes = vectors.groupBy(F.size(vector_col).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return sizes["size"] if sizes else 0


def whitened_embeddings(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Whitened components of quantised embeddings, up to 32 a row.

    Entries become whole numbers, 64 to the unit and moved by a million; entries
    too large for that count as not finite. Rows without a vector, with a NULL
    or non-finite entry, or of another length than most are left out. Repeated
    rows count as often as they come. Returns ``<id_col>, component, n`` (vectors
    fitted), ``deviation`` (n squared times the squared distance from the mean,
    exact), ``whitened, explained`` and ``identity_error``.
    """
    whole = F.transform(vector_col, lambda c: F.when(F.abs(c) < 1e15, F.floor(c.cast("double") * 64) + 1_000_000))
    whole = vectors.select(F.col(id_col), whole.alias("_whole")).filter(
        F.coalesce(F.forall("_whole", lambda x: x.isNotNull()), F.lit(False)))
    size = usual_size(whole, "_whole")
    whole = whole.filter(F.size("_whole") == size)
    fit = fitted(whole, "_whole", size)
    apart = F.zip_with("_whole", F.lit(fit.sums) if fit.sums else F.col("_whole"), lambda x, s: x * fit.n - s)
    deviation = F.aggregate(apart, F.lit(0).cast("bigint"), lambda total, d: total + d * d)
    rows = whitened(whole.withColumn("deviation", deviation), "_whole", fit)
    return rows.select(id_col, "component", F.lit(fit.n).cast("bigint").alias("n"), "deviation", "whitened", "explained",
                       F.lit(identity_error(whole, "_whole", fit)).alias("identity_error"))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened components of all stored embeddings."""
    return whitened_embeddings(read_table(spark, folder, "embeddings"))
