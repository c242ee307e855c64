"""Mixing sources to target weights, in blocks of equal length.

Each source's documents are laid end to end in a pseudorandom order and cut into
blocks of so many words. Every output shard draws how many of its blocks come
from each source: a multinomial draw over what each source has still to give, so
shards differ by chance but the whole mix meets its targets to the word. The
k-th block asked of a source is then found by a permutation of its block numbers,
another one for each pass over the source. No block comes again before all
others had their turn, and none more often than its source may be repeated.

The driver holds one number per source and shard. Documents are counted and laid
out by hash ranges, and texts meet the blocks they belong to by a join on the
block's number, so neither a large source nor a long document is one task's work.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tidemark.sources.tables import new_folder, read_table, write_version

# Permutations are computed in Python tasks; they are shipped with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD = r"[^\x20\x09-\x0D]+"
RANGE_ROWS = 20_000  # documents laid out by one task at a time
STEP = 10_000  # blocks listed by one row


def target_sizes(sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """What each source gives to a mix as large as all sources together: shares
    by weight, but at most ``most`` times its size. The excess goes to the others
    by weight, until no source is above its limit."""
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        share = left / sum(weights[i] for i in free)
        over = {i for i in free if weights[i] * share > most * sizes[i]}
        for i in over or free:
            targets[i] = most * float(sizes[i]) if over else weights[i] * share
        left -= sum(targets[i] for i in over)
        free = free - over if over else set()
    return targets


def shard_counts(blocks: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """How many blocks each shard (row) takes of each source (column): as many
    in all as ``blocks`` says, and equally many a shard, give or take one."""
    rng, left = np.random.default_rng(seed), np.array(blocks, np.int64)
    counts, total = np.zeros((shards, len(blocks)), np.int64), int(left.sum())
    for shard in range(shards):
        room = total * (shard + 1) // shards - total * shard // shards
        while room:  # what a source no longer has is drawn again from the others
            drawn = np.minimum(rng.multinomial(room, left / left.sum()), left)
            counts[shard] += drawn
            left -= drawn
            room -= int(drawn.sum())
    return counts


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where each ``index`` below ``size`` goes in the permutation that ``key``
    names. A four-step Feistel network permutes the next power of four; numbers
    that land outside take another turn until they fall below ``size``."""
    size, key, value = size.astype(np.uint64), key.astype(np.int64).view(np.uint64), index.astype(np.uint64)
    half = np.maximum(1, (np.frexp((size - np.uint64(1)).astype(float))[1] + 1) // 2).astype(np.uint64)
    odd, todo = np.uint64(0x9E3779B97F4A7C15), np.arange(len(value))
    while len(todo):
        bits, own = half[todo], key[todo]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left, right = value[todo] >> bits, value[todo] & mask
        for turn in range(4):
            mixed = (right + own + np.uint64(turn)) * odd
            mixed = (mixed ^ mixed >> np.uint64(29)) * odd
            left, right = right, left ^ (mixed >> np.uint64(32) & mask)
        value[todo] = left << bits | right
        todo = todo[value[todo] >= size[todo]]
    return value.astype(np.int64)


@F.pandas_udf(LongType())
def permuted_column(index: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
    return pd.Series(permuted(index.to_numpy(), size.to_numpy(), key.to_numpy()))


@dataclass
class Mix:
    """A mix of documents.

    ``documents`` has every document's ``id, source, size`` (words), its
    source's ``source_size`` and ``target``, and where it starts in its source
    (``source_no, start``). ``slots`` has every block of the mix: its ``shard``, a
    pseudorandom ``place`` to order the shard by, and the ``words`` it takes of
    block ``block`` of source ``source_no``.
    """

    documents: DataFrame
    slots: DataFrame
    block_words: int

    def spans(self, words=None) -> DataFrame:
        """The parts of documents in the mix: ``shard, place, source_no, start,
        id, offset`` (in the block), ``first_word`` (of the document, from 0) and
        ``n_words``. ``words``, an array column of ``documents``, adds the words
        themselves as ``words``."""
        size, block = self.block_words, F.col("part.block")
        first = F.greatest(block * size - F.col("start"), F.lit(0))
        offset = F.greatest(F.col("start") - block * size, F.lit(0))
        there = F.least(F.col("start") + F.col("size") - block * size, F.lit(size)) - offset
        numbers = F.sequence(F.floor(F.col("start") / size), F.floor((F.col("start") + F.col("size") - 1) / size))

        def part(number):
            own = [] if words is None else [F.slice(
                words, (F.greatest(number * size - F.col("start"), F.lit(0)) + 1).cast("int"), size).alias("words")]
            return F.struct(number.alias("block"), *own)

        parts = self.documents.filter("size > 0").select(
            "id", "source_no", "start", "size", F.explode(F.transform(numbers, part)).alias("part"))
        parts = parts.select("id", "source_no", "start", block.alias("block"), first.alias("first_word"),
                             offset.alias("offset"), there.alias("there"), *([] if words is None else ["part.words"]))
        n_words = F.least(F.col("there"), F.col("words_taken") - F.col("offset"))
        slots = self.slots.withColumnRenamed("words", "words_taken")
        out = parts.join(slots, ["source_no", "block"]).withColumn("n_words", n_words).filter("n_words > 0")
        own = [] if words is None else [F.slice("words", F.lit(1), F.col("n_words").cast("int")).alias("words")]
        return out.select("shard", "place", "source_no", "start", "id", "offset", "first_word", "n_words", *own)

    def texts(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``shard, place, text`` of every block, its words joined by spaces.
        ``docs`` are the documents mixed; here their ids must be unique."""
        words = docs.select(F.col(id_col).alias("id"), F.regexp_extract_all(text_col, F.lit(WORD), F.lit(0)).alias("all_words"))
        spans = Mix(self.documents.join(words, "id"), self.slots, self.block_words).spans(F.col("all_words"))
        blocks = spans.groupBy("shard", "place").agg(F.array_sort(F.collect_list(F.struct("offset", "words"))).alias("spans"))
        return blocks.select("shard", "place", F.array_join(F.flatten("spans.words"), " ").alias("text"))

    def taken(self) -> DataFrame:
        """``documents`` with ``taken``, the words the mix takes of each, repeats
        counted."""
        counts = self.spans().groupBy("source_no", "start").agg(F.sum("n_words").alias("n"))
        known = self.documents.join(counts, ["source_no", "start"], "left")
        taken = F.when(F.col("size") > 0, F.coalesce("n", F.lit(0))).otherwise(F.lit(0)).cast("bigint")
        return known.select("id", "source", "size", "source_size", "target", taken.alias("taken"))


def _laid_out(measured: DataFrame, ranges: int) -> DataFrame:
    """``start``: the words of the source's documents before each one, in the
    order of hash ranges and of hashes within them."""
    placed = measured.withColumn("order", F.xxhash64("id")).withColumn("range", F.pmod("order", F.lit(ranges)))
    before = Window.partitionBy("source_no").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("source_no", "range").agg(F.sum("size").alias("n")).select(
        "source_no", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("source_no", "range").orderBy("order", "id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = placed.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    return placed.join(offsets, ["source_no", "range"]).withColumn("start", F.col("base") + F.col("inside")).drop(
        "order", "range", "base", "inside")


def mixed(docs: DataFrame, folder: str, weights: Sequence[float] = (1, 2, 3), most: float = 3, block_words: int = 1024,
          shards: int = 64, seed: int = 1, id_col: str = "doc_id", source_col: str = "source",
          text_col: str = "text") -> Mix:
    """Mix ``docs`` so that each source's share follows its weight.

    ``weights`` belong to the sources in code point order, NULL last, and start
    again when they are used up. The mix is as large as all documents together,
    and takes no document more than ``most`` times (a whole number, for limits to
    hold to the word).

    A NULL text has no words. Rows that repeat an id are documents of their own;
    other columns are ignored; no rows give an empty mix. The same documents and
    seed give the same mix.
    """
    spark = docs.sparkSession
    measured = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                           F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"))
    measured = spark.read.parquet(write_version(measured, f"{folder}/measured"))
    totals = measured.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    totals.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = [r["size"] for r in totals]
    targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(sizes))], most)

    sources, asked = [], []
    for number, (row, size, target) in enumerate(zip(totals, sizes, targets)):
        passes, rest = divmod(min(round(target), int(most * size)), size) if size else (0, 0)
        asked.append(passes * -(-size // block_words) + -(-rest // block_words))
        sources.append((number, row.source, size, target, asked[-1], rest % block_words))
    counts = shard_counts(asked, shards, seed) if sum(asked) else np.zeros((0, len(asked)), np.int64)
    firsts = np.cumsum(counts, axis=0) - counts
    drawn = [(int(shard), int(number), int(firsts[shard, number]), int(counts[shard, number]))
             for shard, number in zip(*np.nonzero(counts))]

    known = spark.createDataFrame(
        sources, "source_no int, of string, source_size bigint, target double, asked bigint, last_words bigint")
    numbered = measured.join(known, F.col("source").eqNullSafe(F.col("of"))).drop("of", "asked", "last_words")
    documents = _laid_out(numbered, max(1, sum(r.rows for r in totals) // RANGE_ROWS))
    documents = spark.read.parquet(write_version(documents, f"{folder}/documents"))

    # the blocks asked of a source, listed in two steps: a shard may hold very many
    slots = spark.createDataFrame(drawn, "shard int, source_no int, first bigint, n bigint")
    end = F.col("first") + F.col("n") - 1
    slots = (slots.select("shard", "source_no", end.alias("end"), F.explode(F.sequence("first", end, F.lit(STEP))).alias("from"))
                  .select("shard", "source_no", F.explode(F.sequence("from", F.least("end", F.col("from") + STEP - 1))).alias("k"))
                  .join(known, "source_no"))
    whole, blocks = F.floor(F.col("source_size") / block_words), F.ceil(F.col("source_size") / block_words)
    rank, turn = F.col("k") % blocks, F.floor(F.col("k") / blocks)
    # a source's last, shorter block ends every pass; the others are permuted
    size = F.greatest(whole, F.lit(1))
    block = F.when(rank < whole, permuted_column(rank % size, size, F.xxhash64(
        "source_no", turn, F.lit(seed)))).otherwise(whole)
    words = F.when((F.col("k") == F.col("asked") - 1) & (F.col("last_words") > 0), F.col("last_words")).otherwise(block_words)
    slots = slots.select("shard", F.xxhash64("shard", "source_no", "k", F.lit(seed)).alias("place"), "source_no",
                         block.alias("block"), words.cast("bigint").alias("words"))
    return Mix(documents, spark.read.parquet(write_version(slots, f"{folder}/slots")), block_words)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all stored documents takes of each."""
    mix = mixed(read_table(spark, folder, "documents"), new_folder(spark, "mix"))
    return mix.taken().select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")
