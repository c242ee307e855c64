"""Connected components of an undirected graph held as an edge table.

Alternates two star steps until the edges stop changing. The large-star step
moves every larger neighbour of a node to the node's least neighbour; the
small-star step does the same for the smaller ones. Both keep components and
shorten paths, so the number of rounds grows with the logarithm of the graph,
not with its longest chain. Edges never outnumber those given.

Least neighbours are aggregated (partial sums on the map side) and written
before they are joined back, so Spark can split the join on a node with very
many neighbours. Every round reads written tables: a lost executor costs that
round's tasks only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import write_version


def _written(df: DataFrame, folder: str) -> DataFrame:
    return df.sparkSession.read.parquet(write_version(df, folder))


def _star(edges: DataFrame, large: bool, folder: str) -> DataFrame:
    """One star step over ``edges`` (a > b); the result keeps a > b."""
    if large:
        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        ends = edges
    least = _written(ends.groupBy("a").agg(F.min("b").alias("m"))
                         .select("a", F.least("a", "m").alias("m")), f"{folder}/least")
    moved = ends.join(least, "a")
    if large:
        out = moved.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = moved.select(F.inline(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
            F.struct(F.col("a").alias("a"), F.col("m").alias("b")))))
    return _written(out.filter(F.col("a") > F.col("b")).distinct(), f"{folder}/edges")


def components(edges: DataFrame, folder: str) -> DataFrame:
    """``node, component`` for every node of ``edges (a, b)`` but the least one
    of each component; ``component`` is that least node.

    Self-links and repeated or reversed edges are allowed. An empty edge table
    gives an empty result.
    """
    def state(e: DataFrame) -> tuple:
        row = e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return tuple(row)

    edges = _written(edges.filter(F.col("a") != F.col("b"))
                          .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                     f"{folder}/edges")
    before = state(edges)
    while before[0]:
        edges = _star(_star(edges, True, folder), False, folder)
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
