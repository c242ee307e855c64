"""Near-duplicate documents by SimHash and multi-index hashing.

A document's 64-bit fingerprint has a bit set when more than half of its word
shingles' hashes have it set. Two documents are linked when their fingerprints
differ in at most ``max_bits`` bits, and near-duplicate groups are the connected
components of these links.

Pairs are found without comparing all fingerprints. The 64 bits are cut into
segments, each with a search radius, such that fingerprints within ``max_bits``
must agree in at least one segment up to its radius (if every segment differed
by more, the sum would exceed ``max_bits``). Every distinct fingerprint is
stored once under each segment's value, and looks up the small Hamming ball
around its own values; what it meets is kept if the whole distance is small
enough. Lookups per fingerprint are constant, and exact copies take part once.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.graph import components
from tidemark.sources.tables import new_folder, read_table, write_version

# The fingerprint code runs in Python tasks; it is shipped with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HASH_SEED = 42


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of one UTF-8 text as a signed 64-bit integer; 0 without words.

    Words are runs of bytes other than ASCII white space, A-Z lower-cased. Fewer
    words than a shingle make one shingle.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    count = max(1, len(words) - shingle_words + 1)
    starts = np.concatenate(([0], gaps + 1))[:count].tolist()
    ends = np.concatenate((gaps, [len(joined)]))[-count:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], HASH_SEED) for s, e in zip(starts, ends)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    # 255 rows of single-byte counters fit eight to a word without overflowing
    for at in range(0, count, 255 * 256):
        bits = np.unpackbits(hashes[at:at + 255 * 256].astype(">u8").view(np.uint8)).view(np.uint64).reshape(-1, 8)
        sums = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0)
        ones += sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count).view(">i8")[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """The SimHash of a text column as a bigint column."""
    @F.pandas_udf("bigint")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text.cast("binary"))


def segments(max_bits: int) -> list[tuple[int, int, int]]:
    """``(lowest bit, width, radius)`` of each segment for a distance bound.

    With m segments, radius r = max_bits // m suffices for the first
    ``max_bits - m * r + 1`` of them and r - 1 for the rest. m is chosen so that
    no radius passes 1; segments of radius -1 are never searched and left out.
    """
    m = max(2, max_bits // 2 + 1)
    radius, wide = max_bits // m, max_bits % m + 1
    cuts = [64 * i // m for i in range(m + 1)]
    plan = [(cuts[i], cuts[i + 1] - cuts[i], radius if i < wide else radius - 1) for i in range(m)]
    return [s for s in plan if s[2] >= 0]


def _keys(fp: Column, plan: list[tuple[int, int, int]], ball: bool) -> Column:
    """The array of lookup keys of a fingerprint: its segments' values, or all
    values within each segment's radius. A key holds the segment's number."""
    keys = []
    for number, (low, width, radius) in enumerate(plan):
        value = F.shiftrightunsigned(fp, low).bitwiseAND(F.lit((1 << width) - 1).cast("bigint"))
        flips = [0] + ([1 << i for i in range(width)] if ball and radius == 1 else [])
        keys += [F.struct(F.lit(number).alias("segment"),
                          value.bitwiseXOR(F.lit(flip).cast("bigint")).alias("value")) for flip in flips]
    return F.array(*keys)


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a > b`` of ids from distinct fingerprints ``(id, fp)`` that differ
    in at most ``max_bits`` bits (0 to 30)."""
    plan = segments(max_bits)
    table = prints.select(F.col("id").alias("b"), F.col("fp").alias("fp_b"),
                          F.explode(_keys(F.col("fp"), plan, False)).alias("key")).select("b", "fp_b", "key.*")
    probes = prints.select(F.col("id").alias("a"), F.col("fp").alias("fp_a"),
                           F.explode(_keys(F.col("fp"), plan, True)).alias("key")).select("a", "fp_a", "key.*")
    near = F.bit_count(F.col("fp_a").bitwiseXOR(F.col("fp_b"))) <= max_bits
    met = probes.join(table, ["segment", "value"]).filter((F.col("a") > F.col("b")) & near)
    return met.select("a", "b").distinct()


def near_duplicates(docs: DataFrame, folder: str, shingle_words: int = 4, max_bits: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the row's own
    included. NULL, empty and all-space texts have fingerprint 0 and are linked
    like any other. Other columns of ``docs`` are ignored; an empty table gives
    an empty result. Intermediate tables are written under ``folder``.
    """
    spark = docs.sparkSession
    prints = docs.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), shingle_words).alias("fp"))
    prints = spark.read.parquet(write_version(prints, f"{folder}/fingerprints"))
    distinct = prints.groupBy("fp").agg(F.min("id").alias("id"))
    distinct = spark.read.parquet(write_version(distinct, f"{folder}/distinct"))
    merged = components(links(distinct, max_bits), folder)
    groups = (distinct.join(merged, distinct["id"] == merged["node"], "left")
                      .select("fp", F.coalesce("component", "id").alias("component_id")))
    groups = spark.read.parquet(write_version(groups, f"{folder}/groups"))
    return prints.join(groups, "fp").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: four-word shingles, at most four
    differing bits."""
    return near_duplicates(read_table(spark, folder, "documents"), new_folder(spark, "simhash"))
