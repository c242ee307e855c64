"""The price and availability change feed, as batch rules and as streams.

Events arrive out of order: most within a minute, some hours or days late, and
some are redelivered (same ``event_id``, identical values). The batch rules
below define every derived table; the streaming jobs in
:mod:`tidemark.streaming.jobs` maintain the same tables as the feed arrives.

Hot keys: one product may hold a large share of all events. Nothing here
gathers a product's events in one task: per-product sequences are split by
event day and stitched at the day boundaries, and arrival-order maxima are
computed as a two-level prefix scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import normalize_code

EVENT_COLUMNS = ("event_id", "product_id", "event_ts", "arrival_ts", "op", "price", "currency",
                 "availability", "source")
EVENT_SCHEMA = ("event_id bigint, product_id bigint, event_ts timestamp_ntz, arrival_ts timestamp_ntz, "
                "op string, price double, currency string, availability string, source string")


def dedup(events: DataFrame) -> DataFrame:
    """One row per ``event_id`` (redeliveries are identical copies)."""
    return events.dropDuplicates(["event_id"])


def _order_key() -> Column:
    return F.struct("event_ts", "event_id")


def latest_per_product(events: DataFrame) -> DataFrame:
    """Each product's last event by ``(event_ts, event_id)``, deletes included
    (as tombstones). A partial aggregation: associative, so it can be applied
    per micro-batch and again over the per-batch results."""
    last = F.max_by(F.struct(*EVENT_COLUMNS), _order_key())
    return events.groupBy("product_id").agg(last.alias("e")).select("e.*")


def live_prices(latest: DataFrame) -> DataFrame:
    """The latest price per product from :func:`latest_per_product`, without
    products whose last event is a delete; currency trimmed and upper-cased."""
    return latest.filter(F.col("op") != "delete").select(
        "product_id", "price", normalize_code("currency").alias("currency"), "availability", "event_ts",
        "event_id")


def _previous_event(events: DataFrame, cols: list[str]) -> DataFrame:
    """Each event with the product's previous event (by event_ts, event_id) as
    the struct ``prev``.

    The lag runs per product and event day, so a hot product's events spread
    over as many tasks as it has days; the first event of a day takes the last
    event of the product's previous day with events, found on the small table
    of one row per product and day.
    """
    day = F.to_date("event_ts")
    rows = events.withColumn("__day", day)
    w = Window.partitionBy("product_id", "__day").orderBy("event_ts", "event_id")
    rows = rows.withColumn("prev", F.lag(F.struct(*cols)).over(w))
    last_of_day = rows.groupBy("product_id", "__day").agg(
        F.max_by(F.struct(*cols), _order_key()).alias("__last"))
    prev_day = last_of_day.select(
        "product_id", "__day",
        F.lag("__last").over(Window.partitionBy("product_id").orderBy("__day")).alias("__prev_day_last"))
    rows = rows.join(prev_day, ["product_id", "__day"], "left")
    return rows.withColumn("prev", F.coalesce("prev", "__prev_day_last")).drop("__prev_day_last")


def _next_boundary(rows: DataFrame, boundary: Column) -> DataFrame:
    """Each row with ``next_ts``: event_ts of the first later boundary event of
    its product (same day split and stitching as :func:`_previous_event`)."""
    rows = rows.withColumn("__b", F.when(boundary, F.col("event_ts")))
    w = Window.partitionBy("product_id", "__day").orderBy("event_ts", "event_id").rowsBetween(1, Window.unboundedFollowing)
    rows = rows.withColumn("next_ts", F.first("__b", ignorenulls=True).over(w))
    first_of_day = rows.groupBy("product_id", "__day").agg(F.min("__b").alias("__first_b"))
    later = Window.partitionBy("product_id").orderBy("__day").rowsBetween(1, Window.unboundedFollowing)
    next_day = first_of_day.select("product_id", "__day",
                                   F.first("__first_b", ignorenulls=True).over(later).alias("__next_day_b"))
    rows = rows.join(next_day, ["product_id", "__day"], "left")
    return rows.withColumn("next_ts", F.coalesce("next_ts", "__next_day_b")).drop("__next_day_b", "__b")


def version_history(events: DataFrame) -> DataFrame:
    """Versions of (price, availability) per product from de-duplicated events.

    In (event_ts, event_id) order, an upsert opens a version when no version is
    open (first event, or the previous event was a delete) or when its
    (price, availability) differs from the previous event's (NULL equal to
    NULL): while a version is open, its values are those of the last upsert.
    A version ends at the next opening upsert or delete.
    """
    cols = ["op", "price", "availability", "event_ts", "event_id"]
    rows = _previous_event(events.select("product_id", *cols), cols)
    p = F.col("prev")
    is_upsert = F.col("op") == "upsert"
    opens = is_upsert & (p.isNull() | (p["op"] == "delete")
                         | ~F.col("price").eqNullSafe(p["price"])
                         | ~F.col("availability").eqNullSafe(p["availability"]))
    rows = rows.withColumn("__opens", opens)
    rows = _next_boundary(rows, F.col("__opens") | (F.col("op") == "delete"))
    return rows.filter("__opens").select(
        "product_id", "price", "availability", F.col("event_ts").alias("valid_from"),
        F.col("next_ts").alias("valid_to"), "event_id")


def arrival_marks(events: DataFrame, prior_max=None) -> DataFrame:
    """``arrival_ts, max_seen_ts``: for every arrival instant, the greatest
    ``event_ts`` among events that arrived strictly earlier (seeded with
    ``prior_max`` from earlier input).

    A two-level prefix maximum: per arrival instant, then per arrival minute.
    The minute table is small (one row per minute of the feed) and is scanned
    in order; within a minute the scan runs per minute, so no single task sees
    the whole feed.
    """
    per_instant = events.groupBy("arrival_ts").agg(F.max("event_ts").alias("m")).withColumn(
        "minute", F.date_trunc("minute", "arrival_ts"))
    per_minute = per_instant.groupBy("minute").agg(F.max("m").alias("mm"))
    before_minute = per_minute.select(
        "minute", F.max("mm").over(Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)).alias("p"))
    within = per_instant.withColumn("q", F.max("m").over(
        Window.partitionBy("minute").orderBy("arrival_ts").rowsBetween(Window.unboundedPreceding, -1)))
    marks = within.join(before_minute, "minute", "left")
    seen = F.greatest("p", "q")
    if prior_max is not None:
        seen = F.greatest(seen, F.lit(prior_max).cast("timestamp_ntz"))
    return marks.select("arrival_ts", seen.alias("max_seen_ts"))


def with_lateness(events: DataFrame, delay_hours: int = 2, prior_max=None) -> DataFrame:
    """Events with ``max_seen_ts`` and ``late``: an event is late when its
    event_ts is more than ``delay_hours`` before the greatest event_ts among
    events that arrived strictly earlier."""
    marks = arrival_marks(events, prior_max)
    rows = events.join(marks, "arrival_ts")
    late = F.col("event_ts") < F.col("max_seen_ts") - F.expr(f"INTERVAL {delay_hours} HOURS")
    return rows.withColumn("late", F.coalesce(late, F.lit(False)))


def hourly_partials(on_time: DataFrame) -> DataFrame:
    """Per one-hour event-time window and product: events, upserts, deletes.
    Additive, so per-batch partials combine by summing."""
    start = F.date_trunc("hour", "event_ts")
    return on_time.groupBy(start.alias("window_start"), "product_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("op") == "upsert").alias("upserts"),
        F.count_if(F.col("op") == "delete").alias("deletes"))


def merged_partials(partials: DataFrame) -> DataFrame:
    """Add up :func:`hourly_partials` of several batches."""
    return partials.groupBy("window_start", "product_id").agg(
        F.sum("events").alias("events"), F.sum("upserts").alias("upserts"), F.sum("deletes").alias("deletes"))


def hourly_counts(partials: DataFrame) -> DataFrame:
    """Combine :func:`hourly_partials` into one row per window."""
    return merged_partials(partials).groupBy("window_start").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.count(F.lit(1)).cast("bigint").alias("products"),
        F.sum("upserts").cast("bigint").alias("upserts"),
        F.sum("deletes").cast("bigint").alias("deletes"),
    ).select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
             "events", "products", "upserts", "deletes")


def late_events(events: DataFrame, delay_hours: int = 2) -> DataFrame:
    """The de-duplicated events a ``delay_hours`` watermark drops."""
    rows = with_lateness(dedup(events), delay_hours).filter("late")
    return rows.select("event_id", "product_id", "event_ts", "arrival_ts", "max_seen_ts")
