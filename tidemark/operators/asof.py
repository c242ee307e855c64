"""Point-in-time questions answered from a versioned history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import valid_at


def as_of(history: DataFrame, ts) -> DataFrame:
    """The versions valid at ``ts``: ``valid_from <= ts < valid_to`` (an open
    end has no end). A filter, so it reaches the Parquet scan."""
    return history.filter(valid_at(F.lit(ts).cast("timestamp_ntz")))


def hot_keys(facts: DataFrame, key: str, share: float) -> list:
    """Keys that hold more than ``share`` of all rows, at most ``1 / share``."""
    least = share * facts.count()
    counts = facts.filter(F.col(key).isNotNull()).groupBy(key).count()
    return [r[0] for r in counts.filter(F.col("count") > least).select(key).collect()]


def as_of_join(facts: DataFrame, history: DataFrame, key: str, ts_col: str,
               columns: dict[str, str], hot_share: float | None = 0.01) -> DataFrame:
    """Attach to every fact row the history version of its key valid at
    ``facts[ts_col]``; ``columns`` maps history columns to output names, NULL
    when no version matches.

    A left equi-join on the key with the interval as the join condition, so no
    fact row is lost or repeated (versions of a key do not overlap). Keys with
    more than ``hot_share`` of the facts are split by day, and their versions are
    carried into every day they are valid on, so no task joins all facts of a key.
    Facts of one day need no such split: pass None.
    """
    hot = hot_keys(facts, key, hot_share) if hot_share else []
    first, last = facts.filter(F.col(key).isin(hot)).agg(
        F.to_date(F.min(ts_col)), F.to_date(F.max(ts_col))).first() if hot else (None, None)
    split = F.col(key).isin(hot) if hot else F.lit(False)
    no_day = F.lit("1970-01-01").cast("date")
    facts_by_day = facts.withColumn("__day", F.when(split, F.to_date(ts_col)).otherwise(no_day))
    start = F.greatest(F.to_date("valid_from"), F.lit(first).cast("date"))
    end = F.least(F.to_date("valid_to"), F.lit(last).cast("date"))
    days = F.when(~split, F.array(no_day)).when(start <= end, F.sequence(start, F.greatest(start, end)))
    h = history.select(F.col(key).alias("__key"), F.col("valid_from").alias("__from"),
                       F.col("valid_to").alias("__to"), F.explode(days).alias("__of_day"),
                       *[F.col(c).alias(f"__v_{c}") for c in columns])
    cond = ((facts_by_day[key] == h["__key"]) & (facts_by_day["__day"] == h["__of_day"])
            & valid_at(facts_by_day[ts_col], h["__from"], h["__to"]))
    joined = facts_by_day.join(h, cond, "left")
    return joined.select(*facts.columns, *[F.col(f"__v_{c}").alias(out) for c, out in columns.items()])


def rematched(facts: DataFrame, opened: DataFrame, closed: DataFrame, key: str, ts_col: str, version: str,
              first_day: date, last_day: date) -> DataFrame:
    """Facts from ``first_day`` to ``last_day`` whose version is another one since
    a run ``opened`` and ``closed`` versions (at most one of each per key), with
    ``old_key`` and ``new_key``, the ``version`` column before and after.

    An opened version has no end and starts within the one it closes, so it takes
    exactly the key's facts since its start. It is carried into each of their days
    and joined by key and day, so no task reads all facts of a key.
    """
    start = F.greatest(F.to_date("valid_from"), F.lit(first_day))
    days = F.when(start <= F.lit(last_day), F.sequence(start, F.greatest(start, F.lit(last_day))))
    revised = (opened.select(key, F.col("valid_from").alias("__from"), F.col(version).alias("new_key"),
                             days.alias("__days"))
               .join(closed.select(key, F.col(version).alias("old_key")), key, "left")
               .select(key, "__from", "old_key", "new_key", F.explode("__days").alias("__day")))
    by_day = facts.withColumn("__day", F.to_date(ts_col)).filter(F.col("__day") <= F.lit(last_day))
    return by_day.join(revised, [key, "__day"]).filter(F.col(ts_col) >= F.col("__from")).select(
        *facts.columns, "old_key", "new_key")


def total_before(facts: DataFrame, moments: DataFrame, key: str, ts_col: str, amount: str) -> DataFrame:
    """``moments`` with ``total``: the sum of ``amount`` over all facts of the
    key before ``moments[ts_col]``, 0 if there are none.

    Running totals are taken per key and day and added to the totals of the
    key's earlier days, so moments never meet facts in a join and a key with very
    many facts is spread over its days.
    """
    own = [c for c in moments.columns if c not in (key, ts_col)]
    probes = moments.select(key, F.col(ts_col).alias("__at"), F.struct(*own).alias("__own"), F.lit(0).alias("__n"))
    rows = facts.select(key, F.col(ts_col).alias("__at"), F.col(amount).alias("__n"))
    rows = rows.unionByName(probes, allowMissingColumns=True).withColumn("__day", F.to_date("__at"))
    by_day = Window.partitionBy(key).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = rows.groupBy(key, "__day").agg(F.sum("__n").alias("__n")).select(
        key, "__day", F.coalesce(F.sum("__n").over(by_day), F.lit(0)).alias("__earlier"))
    # facts at the very moment come after it
    in_day = Window.partitionBy(key, "__day").orderBy("__at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    at_moment = Window.partitionBy(key, "__day", "__at")
    so_far = F.sum("__n").over(in_day) - F.sum("__n").over(at_moment)
    found = rows.withColumn("__so_far", so_far).filter("__own IS NOT NULL").join(earlier, [key, "__day"])
    return found.select(key, F.col("__at").alias(ts_col), "__own.*", (F.col("__earlier") + F.col("__so_far")).alias("total"))
