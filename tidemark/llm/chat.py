"""Chat logs to training text: collapse cumulative snapshots, then render.

A chat service that logs the whole conversation after every reply stores each
conversation many times, every snapshot a prefix of the next. Only the maximal
ones are wanted. Each turn gets a hash of its place, role and text; their
running sum identifies the conversation up to that turn. A conversation whose
last sum occurs as an inner sum of another is a prefix of it and is left out by
an anti-join; of equal conversations the one with the smallest id stays.

Sums and joins carry hashes only. Shared openings and whole copies are
aggregated before they are compared, so a greeting that starts a third of all
conversations is one row. A conversation becomes one row of text in the end, so
its turns are also what one task must be able to hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import new_folder, read_table, write_version

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def maximal_conversations(turns: DataFrame, folder: str) -> DataFrame:
    """``conv_id, n_turns, n_copies`` of the conversations that are no prefix of
    another, equal ones counted in ``n_copies`` of the one with the least id.

    Turns are ordered by ``turn`` (NULL first), then role and text. A row logged
    twice is one turn; rows without a ``conv_id`` belong to no conversation.
    NULL roles and texts are values of their own.
    """
    spark = turns.sparkSession
    hashed = (turns.filter(F.col("conv_id").isNotNull())
                   .select("conv_id", "turn", F.xxhash64(F.col("role").isNull(), "role", F.col("text").isNull(), "text")
                           .alias("said"), "role", F.md5(F.col("text").cast("binary")).alias("text_md5"))
                   .distinct())
    whole = Window.partitionBy("conv_id")
    placed = hashed.select("conv_id", "said", F.row_number().over(
        whole.orderBy("turn", "role", "text_md5", "said")).alias("place"))
    turn_hash = F.xxhash64("place", "said").cast("decimal(20,0)")
    rolled = placed.select(
        "conv_id", "place", F.count(F.lit(1)).over(whole).alias("n_turns"),
        F.sum(turn_hash).over(whole.orderBy("place").rowsBetween(Window.unboundedPreceding, 0)).alias("prefix"))
    states = rolled.groupBy("place", "prefix").agg(
        F.min(F.when(F.col("place") == F.col("n_turns"), F.col("conv_id"))).alias("conv_id"),
        F.count_if(F.col("place") == F.col("n_turns")).alias("n_copies"),
        F.max("n_turns").alias("longest"))
    # the states are one row per distinct opening; written so both sides read the same
    states = spark.read.parquet(write_version(states, f"{folder}/openings"))
    ended = states.filter(F.col("conv_id").isNotNull())
    continued = states.filter(F.col("longest") > F.col("place")).select("place", "prefix")
    return (ended.join(continued, ["place", "prefix"], "left_anti")
                 .select("conv_id", F.col("place").cast("bigint").alias("n_turns"), "n_copies"))


def rendered(turns: DataFrame, folder: str) -> DataFrame:
    """``conv_id, n_turns, n_copies, text``: each maximal conversation as one
    text, every turn between ``<|im_start|>role`` and ``<|im_end|>``.

    A marker written inside a turn is broken by a space, so no turn can pose as
    another. A NULL role is rendered as ``unknown`` and a NULL text as empty.
    Columns other than ``conv_id, turn, role, text`` are ignored.
    """
    turns = turns.select("conv_id", "turn", "role", "text")

    def safe(column: str, default: str):
        return F.replace(F.coalesce(F.col(column), F.lit(default)), F.lit("<|im_"), F.lit("<| im_"))

    kept = turns.join(maximal_conversations(turns, folder), "conv_id").distinct()
    ordered = F.sort_array(F.collect_list(F.struct(
        "turn", "role", F.md5(F.col("text").cast("binary")).alias("text_md5"),
        F.concat(F.lit(OPEN), safe("role", "unknown"), F.lit("\n"), safe("text", ""), F.lit(CLOSE + "\n")).alias("line"))))
    return (kept.groupBy("conv_id", "n_turns", "n_copies").agg(ordered.alias("lines"))
                .select("conv_id", "n_turns", "n_copies", F.array_join("lines.line", "").alias("text")))


def rendered_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every maximal stored conversation as training text."""
    return rendered(read_table(spark, folder, "conversations"), new_folder(spark, "chat"))
