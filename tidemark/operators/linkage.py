"""Grouping keys linked through shared codes (connected components).

Keys and codes form a bipartite graph: a key is linked to every code its rows
carry. Groups are its connected components, labelled by their smallest key.
Labels spread by alternating two grouped minimums (code: least label of its
keys; key: least label of its codes) until no label changes. Each round is two
partial aggregations, so a code shared by very many keys never lands whole in
one task; the number of rounds grows with the longest chain of links, not with
the data. Each round's labels are written to the job folder, which cuts the
lineage and lets a lost executor recompute one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import write_version


def components(edges: DataFrame, folder: str, key: str = "key", code: str = "code") -> DataFrame:
    """``key, group_id`` for every key of ``edges`` (``key, code``), where
    ``group_id`` is the smallest key of its connected component."""
    spark = edges.sparkSession
    edges = edges.select(F.col(key).alias("k"), F.col(code).alias("c")).distinct()
    path = write_version(edges, f"{folder}/edges")
    edges = spark.read.parquet(path)
    labels = edges.select("k").distinct().withColumn("label", F.col("k"))
    labels = spark.read.parquet(write_version(labels, f"{folder}/labels"))
    while True:
        per_code = edges.join(labels, "k").groupBy("c").agg(F.min("label").alias("cl"))
        offered = edges.join(per_code, "c").groupBy("k").agg(F.min("cl").alias("offer"))
        nxt = (labels.join(offered, "k", "left")
                     .select("k", F.least("label", F.coalesce("offer", "label")).alias("label"),
                             (F.col("offer") < F.col("label")).alias("moved")))
        written = spark.read.parquet(write_version(nxt, f"{folder}/labels"))
        if written.filter(F.col("moved")).limit(1).count() == 0:
            return written.select(F.col("k").alias(key), F.col("label").alias("group_id"))
        labels = written.select("k", "label")


def linked_groups(rows: DataFrame, key: str, codes: list[str], folder: str) -> DataFrame:
    """Keys sharing any non-NULL value of ``codes`` (transitively), in groups of
    two or more: ``key, group_id, group_size``."""
    edge_parts = [rows.filter(F.col(c).isNotNull())
                      .select(F.col(key).alias("key"),
                              F.concat(F.lit(f"{c}:"), F.col(c).cast("string")).alias("code"))
                  for c in codes]
    edges = edge_parts[0]
    for e in edge_parts[1:]:
        edges = edges.unionByName(e)
    groups = components(edges, folder)
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).cast("bigint").alias("group_size"))
    return (groups.join(sizes, "group_id").filter(F.col("group_size") >= 2)
                  .select(F.col("key").alias(key), "group_id", "group_size"))
