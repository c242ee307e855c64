"""Timestamp snapshot history.

Unlike the dimension, the snapshot versions a product only on a later
``updated_at``; edits that leave ``updated_at`` alone are missed, and a product
missing from an extract has its open version closed at that run's ``run_ts``.

* A product with no open version opens one at ``updated_at``; if it had
  versions before, at the later of ``updated_at`` and its last ``valid_to``.
* A product whose ``updated_at`` is later than its open version's closes that
  version at the new ``updated_at`` and opens one there.
* Open versions of products absent from the batch close at ``run_ts``.
* ``scd_id`` is the MD5 of the product id and ``valid_from``.

:func:`apply_batch` is one daily run. :func:`rebuild` computes the same history
for many runs at once with window functions only: each product's presence over
the run dates splits into runs of consecutive dates (gaps and islands); inside a
run a version opens where ``updated_at`` exceeds every earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.keys import surrogate_key

SNAPSHOT_COLUMNS = (
    "product_id", "title", "brand", "category", "price", "currency",
    "description", "url", "availability", "updated_at", "uniq_id", "scd_id",
    "valid_from", "valid_to",
)
VALUE_COLUMNS = SNAPSHOT_COLUMNS[:11]


def _select(df: DataFrame, valid_from, valid_to, key: str = "product_id") -> DataFrame:
    values = {
        "scd_id": surrogate_key(F.col(key), valid_from),
        "valid_from": valid_from,
        "valid_to": valid_to.cast("timestamp_ntz"),
    }
    return df.select(*[(values[c] if c in values else F.col(c)).alias(c) for c in SNAPSHOT_COLUMNS])


def snapshot_batch(guarded: DataFrame) -> DataFrame:
    """A guarded batch as the snapshot reads it: rows with an ``updated_at``."""
    return guarded.filter(F.col("updated_at").isNotNull())


def close_absent(open_versions: DataFrame, batch: DataFrame, run_ts, key: str = "product_id") -> DataFrame:
    """Open versions whose key is absent from ``batch``, closed at ``run_ts``."""
    gone = open_versions.join(batch.select(key), key, "left_anti")
    return gone.withColumn("valid_to", F.lit(run_ts).cast("timestamp_ntz")).select(*SNAPSHOT_COLUMNS)


def moving_keys(snapshot: DataFrame, batch: DataFrame, key: str = "product_id") -> DataFrame:
    """Keys whose versions a run of ``batch`` opens or closes; :func:`apply_batch`
    leaves those of all other keys as they are. Only keys and times are joined."""
    cur = snapshot.filter(F.col("valid_to").isNull()).select(key, F.col("updated_at").alias("__open"))
    joined = batch.select(key, F.col("updated_at").alias("__new")).join(cur, key, "full_outer")
    return joined.filter(~F.coalesce(F.col("__new") <= F.col("__open"), F.lit(False))).select(key)


def apply_batch(snapshot: DataFrame | None, batch: DataFrame, run_ts, key: str = "product_id") -> DataFrame:
    """One daily run of the snapshot. ``batch`` is a :func:`snapshot_batch`.

    One full outer join of the batch with the open versions on the key; each
    joined row emits what it leaves in the table through ``inline``: the open
    version kept, or closed (newer ``updated_at`` or absent) with a new version
    when the batch row opens one. Only keys that arrive without an open version
    look up their last ``valid_to``, by a semi-join of the closed history with
    those keys, so the closed history is not aggregated as a whole; it is
    otherwise passed through untouched.
    """
    batch = batch.select(*VALUE_COLUMNS)
    if snapshot is None:
        return _select(batch, F.col("updated_at"), F.lit(None))
    open_versions = snapshot.filter(F.col("valid_to").isNull())
    history = snapshot.filter(F.col("valid_to").isNotNull())
    types = dict(snapshot.dtypes)
    arriving = batch.select(key).join(open_versions.select(key), key, "left_anti")
    # A version closed by a newer updated_at has a successor opened at that
    # same instant (valid_from = updated_at = its valid_to); the others were
    # closed by absence, at increasing run times, so the last one ends last.
    past = history.join(arriving, key, "left_semi")
    # A version of no length would be its own successor.
    follows = (F.col("valid_from") == F.col("updated_at")) & (F.col("valid_from") != F.col("valid_to"))
    successors = past.filter(follows).select(
        key, F.col("valid_from").alias("valid_to"))
    last_end = (past.join(successors, [key, "valid_to"], "left_anti").groupBy(key)
                .agg(F.max("valid_to").alias("__last_valid_to")))
    cur = open_versions.select(F.col(key).alias("__key"), F.struct(*SNAPSHOT_COLUMNS).alias("open"))
    b = batch.select(*[F.col(c).alias(f"__b_{c}") for c in VALUE_COLUMNS])
    joined = (b.join(cur, b[f"__b_{key}"] == cur["__key"], "full_outer")
               .join(last_end, F.col(f"__b_{key}") == last_end[key], "left"))
    in_batch = F.col(f"__b_{key}").isNotNull()
    has_open = F.col("open").isNotNull()
    updated = F.col(f"__b_updated_at")
    newer = has_open & in_batch & (updated > F.col("open")["updated_at"])
    opens = in_batch & (~has_open | newer)
    start = F.when(has_open | F.col("__last_valid_to").isNull(), updated).otherwise(
        F.greatest(updated, F.col("__last_valid_to")))
    close_at = F.when(newer, updated).otherwise(F.lit(run_ts).cast("timestamp_ntz"))

    def field(c: str, value):
        return value.cast(types[c]).alias(c)

    opened = F.struct(*[
        field(c, surrogate_key(F.col(f"__b_{key}"), start)) if c == "scd_id"
        else field(c, start) if c == "valid_from"
        else field(c, F.lit(None)) if c == "valid_to"
        else field(c, F.col(f"__b_{c}"))
        for c in SNAPSHOT_COLUMNS])
    closed = F.struct(*[field(c, close_at) if c == "valid_to" else field(c, F.col("open")[c])
                        for c in SNAPSHOT_COLUMNS])
    kept = F.struct(*[field(c, F.col("open")[c]) for c in SNAPSHOT_COLUMNS])
    closes = has_open & (newer | ~in_batch)
    emitted = F.array(
        F.when(has_open & ~closes, kept),
        F.when(closes, closed),
        F.when(opens, opened),
    )
    merged = joined.select(F.inline(F.filter(emitted, lambda r: r.isNotNull())))
    return history.select(*SNAPSHOT_COLUMNS).unionByName(merged)


def _opening_rows(batches: DataFrame, runs: DataFrame, key: str) -> DataFrame:
    """Batch rows that open a version, with ``valid_from``, ``valid_to`` and
    their presence-run bookkeeping (see :func:`rebuild`)."""
    order = Window.orderBy("extract_date")
    numbered = runs.select("extract_date", "run_ts", (F.row_number().over(order) - 1).alias("idx"))
    numbered = numbered.withColumn("next_run_ts", F.lead("run_ts").over(order)).drop("run_ts")
    rows = batches.select("extract_date", *VALUE_COLUMNS).join(F.broadcast(numbered), "extract_date")

    by_key = Window.partitionBy(key).orderBy("idx")
    rows = (rows.withColumn("prev_idx", F.lag("idx").over(by_key))
                .withColumn("prev_close", F.lag("next_run_ts").over(by_key)))
    starts_run = F.col("prev_idx").isNull() | (F.col("idx") - F.col("prev_idx") > 1)
    rows = rows.withColumn("run_first", starts_run).withColumn(
        "run_no", F.sum(starts_run.cast("int")).over(by_key))

    in_run = Window.partitionBy(key, "run_no").orderBy("idx")
    rows = (rows.withColumn("prev_max", F.max("updated_at").over(in_run.rowsBetween(Window.unboundedPreceding, -1)))
                .withColumn("run_close", F.last("next_run_ts").over(
                    in_run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))))
    opens = rows.filter(F.col("run_first") | (F.col("updated_at") > F.col("prev_max")))
    returned = F.col("run_first") & F.col("prev_idx").isNotNull()
    start = F.when(returned, F.greatest(F.col("updated_at"), F.col("prev_close"))).otherwise(F.col("updated_at"))
    opens = opens.withColumn("valid_from", start).withColumn("returned", returned)
    return opens.withColumn("valid_to", F.coalesce(F.lead("valid_from").over(in_run), F.col("run_close")))


def rebuild(batches: DataFrame, runs: DataFrame, key: str = "product_id") -> DataFrame:
    """The snapshot after every run in ``runs`` (``extract_date, run_ts``, one
    row per run date), from their snapshot batches at once.

    ``runs`` has one row per run date, so it is broadcast; the batches are
    shuffled once on the key and every window reuses that partitioning.
    """
    return _select(_opening_rows(batches, runs, key), F.col("valid_from"), F.col("valid_to"), key)


def returns(batches: DataFrame, runs: DataFrame, key: str = "product_id") -> DataFrame:
    """Versions closed because their key was absent from a run and followed by
    a later version: ``key, left_at`` (the closing run's ``run_ts``) and
    ``returned_at`` (the next version's ``valid_from``)."""
    opens = _opening_rows(batches, runs, key).filter(F.col("returned"))
    return opens.select(key, F.col("prev_close").alias("left_at"), F.col("valid_from").alias("returned_at"))
