"""Cheap aggregates for large inputs: sketches and heavy hitters.

All are single aggregations with map-side partial aggregation; only sketches or
per-group counts cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_estimate(df: DataFrame, by: list[str], col: str, rsd: float = 0.01) -> DataFrame:
    """Per group, a HyperLogLog++ estimate of the distinct non-NULL ``col``
    values (``products_estimate``), with relative standard deviation ``rsd``."""
    return df.groupBy(*by).agg(F.approx_count_distinct(col, rsd).cast("double").alias("products_estimate"))


def quantiles(df: DataFrame, by: list[str], col: str, probs: dict[str, float], accuracy: int = 10000) -> DataFrame:
    """Per group, the exact row count and approximate quantiles of ``col``
    (values taken from the data; rank error at most n / ``accuracy``)."""
    names = list(probs)
    q = F.percentile_approx(F.col(col).cast("double"), [probs[n] for n in names], accuracy)
    out = df.groupBy(*by).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"), q.alias("__q"))
    return out.select(*by, "n_rows", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, col: str, min_share: float) -> DataFrame:
    """Values holding at least ``min_share`` of all rows, with their share.

    Per-value counts are exact and cost one partial aggregation (its shuffle is
    one row per value and task); the total is the sum of those counts, so the
    input is read once.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("__n"))
    total = counts.agg(F.sum("__n").alias("__total"))
    shares = counts.crossJoin(total).select(col, (F.col("__n") / F.col("__total")).cast("double").alias("share_estimate"))
    return shares.filter(F.col("share_estimate") >= F.lit(min_share))
