"""Balanced sharding that keeps linked documents together.

Documents that share a text, or the opening or closing lines that near copies
share, are linked. Label propagation moves them towards the shard where most of
their neighbours are: each round every vertex adds up, over its links, the share
of the link's members in each shard and prefers the largest. A shard takes
newcomers only up to its quota, so sizes stay even while fewer links are cut.
Documents without links then fill the room that is left.
The last step evens the sizes out exactly: documents are ranked shard by shard
with equal texts side by side, and the ranks are cut into equal runs.

A vertex is a text with all its copies, so copies move as one. A text with so
many copies that no shard could take them is dealt into pieces first. Rounds run
on vertices and links without texts, each link is aggregated per shard before it
is joined, and ranks are counted in blocks whose offsets are summed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import new_folder, read_table, write_version


def text_links(text: Column) -> Column:
    """Hashes by which near copies are linked: the least and the greatest hash
    of the text's lines, blank ones left out."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line) != "")
    lines = F.transform(lines, lambda line: F.xxhash64(line))
    return F.array_distinct(F.array_compact(F.array(F.array_min(lines), F.array_max(lines))))


def _preferred(links: DataFrame, labels: DataFrame, full: list[int], folder: str) -> DataFrame:
    """``vertex, wish, circle, crowd``: the shard holding most of each vertex's
    neighbours, among its own and those that are not full; its least link and
    the size of its largest. Ties go by the least link, which neighbours mostly
    have in common, or they would swap places for ever."""
    placed = links.join(labels, "vertex")
    boards = (placed.groupBy("link", "shard").agg(F.sum("n").alias("members")).groupBy("link")
                    .agg(F.sum("members").alias("all"), F.collect_list(F.struct("shard", "members")).alias("board")))
    # written, so that the join below is planned by its size and can split a very common link
    boards = links.sparkSession.read.parquet(write_version(boards, f"{folder}/boards"))
    heard = placed.select("vertex", "link", F.col("shard").alias("own")).join(boards, "link").select(
        "vertex", "link", "own", "all", F.inline("board"))
    if full:
        heard = heard.filter((F.col("shard") == F.col("own")) | ~F.col("shard").isin(full))
    tallied = heard.groupBy("vertex", "shard").agg(
        F.round(F.sum(F.col("members") / F.col("all")), 9).alias("votes"),
        F.min("link").alias("circle"), F.max("all").alias("crowd"))
    return tallied.groupBy("vertex").agg(
        F.max_by("shard", F.struct("votes", F.xxhash64("shard", "circle"))).alias("wish"),
        F.min("circle").alias("circle"), F.max("crowd").alias("crowd"))


def admitted_shares(flows: dict[tuple[int, int], int], shards: int, quota: float) -> tuple[list[float], list[int]]:
    """For each shard, the share of would-be newcomers it can take when those
    who leave make room, and the shards that must turn most away. ``flows`` counts
    documents by present and wished shard."""
    load = [sum(n for (here, _), n in flows.items() if here == s) for s in range(shards)]
    moves = {k: n for k, n in flows.items() if k[0] != k[1]}
    share = [1.0] * shards
    for _ in range(50):  # starts with all moving; less room only ever lowers the shares
        for s in range(shards):
            coming = sum(n for (_, to), n in moves.items() if to == s)
            leaving = sum(n * share[to] for (here, to), n in moves.items() if here == s)
            share[s] = min(share[s], max(0.0, (quota - load[s] + leaving) / coming)) if coming else 1.0
    return share, [s for s in range(shards) if share[s] < 0.5]


def propagated(vertices: DataFrame, links: DataFrame, shards: int, quota: float, folder: str,
               rounds: int = 10) -> DataFrame:
    """``vertex, n, shard`` for ``vertices (vertex, n)``, n documents each, and
    ``links (vertex, link)``: label propagation with at most about ``quota``
    documents in a shard.

    Shards start even by hash. When more vertices wish to enter a shard than it
    can take, a hash decides who may: neighbours together, but the members of a
    link too large for that each on their own. Stops early when nobody wishes to
    move.
    """
    spark = vertices.sparkSession
    labels = vertices.withColumn("shard", F.pmod(F.xxhash64("vertex"), F.lit(shards)).cast("int"))
    labels = spark.read.parquet(write_version(labels, f"{folder}/labels"))
    full: list[int] = []
    for turn in range(rounds):
        wishes = labels.join(_preferred(links, labels, full, folder), "vertex", "left").withColumn(
            "wish", F.coalesce("wish", "shard"))
        wishes = spark.read.parquet(write_version(wishes, f"{folder}/wishes"))
        rows = wishes.groupBy("shard", "wish").agg(F.sum("n").alias("n")).collect()  # at most shards squared
        flows = {(r.shard, r.wish): r.n for r in rows}
        if all(here == to for here, to in flows):
            break
        shares, crowded = admitted_shares(flows, shards, quota)
        full = sorted({*full, *crowded})
        chance = F.get(F.array(*[F.lit(a) for a in shares]), F.col("wish"))
        drawn_by = F.when(F.col("crowd") > quota / 10, F.col("vertex")).otherwise(F.col("circle"))
        draw = F.pmod(F.xxhash64(drawn_by, F.lit(turn)), F.lit(1_000_000)) / 1_000_000
        labels = wishes.select("vertex", "n", F.when(draw < chance, F.col("wish")).otherwise(F.col("shard")).alias("shard"))
        labels = spark.read.parquet(write_version(labels, f"{folder}/labels"))
    return labels


def filled(vertices: DataFrame, labels: DataFrame, shards: int, quota: float) -> DataFrame:
    """``vertex, label`` for all vertices: those of ``labels`` where they are,
    the others spread by hash over the room that is left."""
    load = {r.shard: r.n for r in labels.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    room = [max(0.0, quota - load.get(s, 0)) for s in range(shards)]
    total = sum(room) or 1.0
    draw = F.pmod(F.xxhash64("vertex"), F.lit(1_000_000)) / 1_000_000
    spread = sum(((draw >= sum(room[:s]) / total).cast("int") for s in range(1, shards)), F.lit(0))
    return vertices.join(labels.select("vertex", "shard"), "vertex", "left").select(
        "vertex", F.coalesce("shard", spread).alias("label"))


def sharded(docs: DataFrame, folder: str, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, size, text_crc32, shard, slot`` for every row of ``docs``.

    Shards 0 to ``shards - 1`` hold equally many documents, give or take one;
    ``slot`` counts from 0 in each without gaps. ``size`` is the text's UTF-8
    bytes plus 1 and ``text_crc32`` their checksum; a NULL text counts as empty.
    Equal texts share a shard unless its edge runs through them. Other columns
    are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    slim = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("bigint").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("copy"),
                       text_links(text).alias("links"))
    slim = spark.read.parquet(write_version(slim, f"{folder}/documents"))
    total = slim.count()
    largest = max(1, total // (shards * 8))
    counts = slim.groupBy("copy").agg(F.count(F.lit(1)).alias("copies"), F.first("links").alias("links"))
    # only texts with more copies than a vertex may hold; there are at most 8 x shards of them
    crowded = counts.filter(F.col("copies") > largest).select("copy", F.ceil(F.col("copies") / largest).alias("pieces"))
    crowded = F.broadcast(spark.read.parquet(write_version(crowded, f"{folder}/crowded")))
    piece = F.pmod(F.xxhash64("id"), F.coalesce("pieces", F.lit(1)))
    slim = slim.join(crowded, "copy", "left").withColumn("vertex", F.xxhash64("copy", piece)).drop("pieces")
    vertices = slim.groupBy("vertex").agg(F.count(F.lit(1)).alias("n"), F.first("copy").alias("copy"),
                                          F.first("links").alias("links"))
    vertices = spark.read.parquet(write_version(vertices, f"{folder}/vertices"))
    links = vertices.select("vertex", F.explode(F.array_union("links", F.array("copy"))).alias("link"))
    shared = links.groupBy("link").agg(F.count(F.lit(1)).alias("members")).filter(F.col("members") > 1).select("link")
    shared = spark.read.parquet(write_version(shared, f"{folder}/shared"))
    links = spark.read.parquet(write_version(links.join(shared, "link"), f"{folder}/links"))
    quota = total / shards
    linked = vertices.select("vertex", "n").join(links.select("vertex").distinct(), "vertex", "left_semi")
    labels = filled(vertices, propagated(linked, links, shards, quota, folder), shards, quota)

    # ranks: within blocks of (shard, hash range), after the sizes of all blocks before
    blocks = max(1, round(math.sqrt(total) / 16))
    placed = slim.join(labels, "vertex").select(
        "id", "size", "text_crc32", "vertex", "label", F.pmod("vertex", F.lit(blocks)).alias("block"))
    placed = spark.read.parquet(write_version(placed, f"{folder}/placed"))
    before = Window.orderBy("label", "block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("label", "block").agg(F.count(F.lit(1)).alias("rows")).select(
        "label", "block", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    inside = F.row_number().over(Window.partitionBy("label", "block").orderBy("vertex", "id")) - 1
    ranked = placed.withColumn("inside", inside).join(offsets, ["label", "block"]).withColumn(
        "rank", F.col("offset") + F.col("inside"))
    exact = F.expr(f"(rank * {shards}L) div {max(total, 1)}L")
    start = F.expr(f"(shard * {total}L + {shards - 1}L) div {shards}L")
    return (ranked.withColumn("shard", exact).withColumn("slot", F.col("rank") - start)
                  .select(F.col("id").alias(id_col), "size", "text_crc32", F.col("shard").cast("int").alias("shard"), "slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document in one of 16 shards of equal row counts."""
    placed = sharded(read_table(spark, folder, "documents"), new_folder(spark, "shards"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
