"""Comparing extracts, sampling products and applying bulk edits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.money import pct_change


def sample_hash(key: Column, seed: int) -> Column:
    """Lower-case hex MD5 of '<seed>-<key>'."""
    return F.md5(F.concat(F.lit(f"{seed}-"), key.cast("string")))


def sample_keys(df: DataFrame, key: str, n: int = 20, seed: int = 42) -> DataFrame:
    """Exactly ``n`` rows (all, if fewer), repeatably and without replacement:
    the first by the seeded hash of the key, then by the key.

    A distributed top-k: each partition keeps its best ``n`` before the merge.
    ``sample_rank`` is numbered over those ``n`` rows only.
    """
    h = sample_hash(F.col(key), seed)
    top = df.withColumn("__h", h).orderBy("__h", key).limit(n)
    return top.withColumn("sample_rank", F.row_number().over(Window.orderBy("__h", key)).cast("int")).drop("__h")


def bulk_update(batch: DataFrame, keys: DataFrame, key: str, updated_at, seed: int = 42,
                prefix: str = "Updated - ") -> DataFrame:
    """Raise the price of the chosen keys by 10-30% and prefix about half of
    their titles; set their ``updated_at``.

    With h the seeded hash of the key and u its first 8 hex digits over 2^32,
    the new price is price * (1.10 + 0.20 u) exactly, rounded half up to cents
    (computed in whole cents with integer decimal arithmetic, so no binary
    rounding creeps in). The title gets ``prefix`` when h's 9th hex digit is
    0-7. ``keys`` holds at most a fixed number of rows, so it is broadcast.
    """
    chosen = F.broadcast(keys.select(F.col(key).alias("__key")).distinct().withColumn("__hit", F.lit(True)))
    joined = batch.join(chosen, batch[key] == chosen["__key"], "left")
    hit = F.coalesce(F.col("__hit"), F.lit(False))
    h = sample_hash(F.col(key), seed)
    k = F.conv(F.substring(h, 1, 8), 16, 10).cast("decimal(38,0)")
    cents = (F.col("price") * F.lit(100)).cast("decimal(38,0)")
    two32 = 4294967296
    # new cents = cents * (11 * 2^32 + 2k) / (10 * 2^32), rounded half up:
    # floor((2 * num + den) / (2 * den)) with an exact integer division.
    num = cents * (F.lit(11 * two32).cast("decimal(38,0)") + k * F.lit(2).cast("decimal(38,0)"))
    den = F.lit(10 * two32).cast("decimal(38,0)")
    numerator = (num * F.lit(2).cast("decimal(38,0)") + den).cast("decimal(38,0)")
    joined = joined.withColumn("__n", numerator).withColumn("__d", (den * F.lit(2)).cast("decimal(38,0)"))
    new_cents = F.expr("__n div __d")
    new_price = (new_cents.cast("decimal(38,0)") / F.lit(100)).cast(batch.schema["price"].dataType)
    ninth = F.conv(F.substring(h, 9, 1), 16, 10).cast("int")
    title = F.when(hit & (ninth <= 7), F.concat(F.lit(prefix), F.col("title"))).otherwise(F.col("title"))
    values = {
        "price": F.when(hit, new_price).otherwise(F.col("price")),
        "title": title,
        "updated_at": F.when(hit, F.lit(updated_at).cast("timestamp_ntz")).otherwise(F.col("updated_at")),
    }
    return joined.select(*[(values[c] if c in values else F.col(c)).alias(c) for c in batch.columns])


def previous_run_dates(spark: SparkSession, dates: list) -> DataFrame:
    """``extract_date, prev_date`` for consecutive run dates (small)."""
    rows = list(zip(dates[1:], dates[:-1]))
    return spark.createDataFrame(rows, "extract_date date, prev_date date")


def with_previous_run(batches: DataFrame, prev_dates: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Each batch row with the same key's row of the previous run date as the
    struct ``prev`` (NULL when the key was absent from that run).

    A window over the key's rows; the batches are already partitioned on the
    key, so nothing is shuffled again. The run-date pairs are one row per run
    date and are broadcast.
    """
    w = Window.partitionBy(key).orderBy("extract_date")
    prev = F.lag(F.struct("extract_date", *cols)).over(w)
    rows = batches.withColumn("__prev", prev).join(F.broadcast(prev_dates), "extract_date")
    matched = F.when(F.col("__prev")["extract_date"] == F.col("prev_date"), F.col("__prev"))
    return rows.withColumn("prev", matched).drop("__prev")


def price_changes(batches: DataFrame, prev_dates: DataFrame, key: str = "product_id") -> DataFrame:
    """Keys present in two consecutive runs whose price differs:
    ``extract_date, key, old_price, new_price, pct_change`` (rounded half up to
    one decimal, NULL when old_price is 0)."""
    rows = with_previous_run(batches, prev_dates, key, ["price", "updated_at"])
    moved = rows.filter(F.col("prev").isNotNull() & (F.col("prev")["price"] != F.col("price")))
    return moved.select(
        "extract_date", key, F.col("prev")["price"].alias("old_price"), F.col("price").alias("new_price"),
        pct_change(F.col("price"), F.col("prev")["price"]).alias("pct_change"),
    )


def silent_price_edits(batches: DataFrame, prev_dates: DataFrame, key: str = "product_id") -> DataFrame:
    """Price changes between consecutive runs with an equal, non-NULL
    ``updated_at`` on both sides: edits a timestamp-based history misses."""
    rows = with_previous_run(batches, prev_dates, key, ["price", "updated_at"])
    p = F.col("prev")
    silent = rows.filter(p.isNotNull() & (p["price"] != F.col("price")) & F.col("updated_at").isNotNull()
                         & (p["updated_at"] == F.col("updated_at")))
    return silent.select("extract_date", key, p["price"].alias("old_price"), F.col("price").alias("new_price"),
                         "updated_at")
