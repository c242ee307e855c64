"""Catalog jobs on sales and stock over time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.asof import total_before
from tidemark.plans import catalog_sql as sql
from tidemark.plans.context import Catalog
from tidemark.plans.streams import PRICE_EVENT_HISTORY_SQL
from tidemark.streaming.price_events import version_history


def price_changes(dimension: DataFrame) -> DataFrame:
    """``product_id, changed_at, old_price, new_price`` of every version whose
    price differs from the version before it."""
    before = F.lag("price").over(Window.partitionBy("product_id").orderBy("valid_from"))
    rows = dimension.select("product_id", F.col("valid_from").alias("changed_at"), before.alias("old_price"),
                            F.col("price").alias("new_price"))
    return rows.filter("old_price <> new_price")


def units_around_changes(lines: DataFrame, changes: DataFrame, days: int = 7) -> DataFrame:
    """``changes`` with ``units_before`` and ``units_after``: quantities ordered
    within ``days`` days before and from each change. Three running totals tell
    both, so no line is joined to a change."""
    edges = F.explode(F.array(*[F.struct(F.lit(i).alias("edge"), (F.col("changed_at") + F.expr(f"INTERVAL {i * days} DAY"))
                                         .alias("ordered_at")) for i in (-1, 0, 1)]))
    moments = changes.select("*", edges.alias("e")).select(*changes.columns, "e.*")
    totals = total_before(lines, moments, "product_id", "ordered_at", "quantity")
    at = {i: F.max(F.when(F.col("edge") == i, F.col("total"))) for i in (-1, 0, 1)}
    return totals.groupBy(*changes.columns).agg((at[0] - at[-1]).alias("units_before"), (at[1] - at[0]).alias("units_after"))


def sales_around_changes(spark: SparkSession, folder: str, first: datetime = datetime(2025, 3, 8),
                         last: datetime = datetime(2025, 3, 16)) -> DataFrame:
    """Units of a product ordered in the week before and the week after each of its
    price changes from ``first`` to ``last``, the changes whose weeks the stored
    orders cover. Returns lower the sums."""
    cat = Catalog(spark, folder)
    changes = price_changes(cat.dimension()).filter(F.col("changed_at").between(F.lit(first), F.lit(last)))
    return units_around_changes(cat.basket_lines, changes)


def stock_time(versions: DataFrame, end: datetime) -> DataFrame:
    """``product_id, stock_date, listed_seconds, out_of_stock_seconds`` from
    versions of price and availability, cut at midnight and at ``end``."""
    until = F.least(F.coalesce("valid_to", F.lit(end)), F.lit(end)).cast("timestamp_ntz")
    spans = versions.select("product_id", "availability", "valid_from", until.alias("until")).filter("valid_from < until")
    days = spans.withColumn("stock_date", F.explode(F.sequence(F.to_date("valid_from"), F.to_date("until"))))
    midnight = F.col("stock_date").cast("timestamp_ntz")
    length = F.timestamp_diff("MICROSECOND", F.greatest("valid_from", midnight),
                              F.least(F.col("until"), midnight + F.expr("INTERVAL 1 DAY")))
    out = F.when(F.col("availability") == "OutOfStock", length).otherwise(0)
    return (days.groupBy("product_id", "stock_date")
                .agg(F.sum(length).alias("listed"), F.sum(out).alias("missing")).filter("listed > 0")
                .select("product_id", "stock_date", (F.col("listed") / 1e6).alias("listed_seconds"),
                        (F.col("missing") / 1e6).alias("out_of_stock_seconds")))


def daily_stock_time(spark: SparkSession, folder: str, end: datetime = datetime(2025, 3, 23)) -> DataFrame:
    """How long each product was listed and out of stock on each day up to
    ``end``, by the change feed."""
    events = Catalog(spark, folder).price_events.dropDuplicates(["event_id"])
    return stock_time(version_history(events), end)


# ---------------------------------------------------------------- reference SQL
# What each job above returns, stated in DuckDB SQL over the stored tables.

SALES_AROUND_CHANGES_SQL = "WITH RECURSIVE " + sql.dimension_sql() + """,
priced AS (SELECT product_id, valid_from AS changed_at, price AS new_price,
                  lag(price) OVER (PARTITION BY product_id ORDER BY valid_from) AS old_price FROM dimension),
changes AS (SELECT * FROM priced WHERE old_price <> new_price AND changed_at BETWEEN '2025-03-08' AND '2025-03-16')
SELECT c.product_id, changed_at, old_price, new_price,
       coalesce(sum(quantity) FILTER (WHERE ordered_at < changed_at), 0)::BIGINT AS units_before,
       coalesce(sum(quantity) FILTER (WHERE ordered_at >= changed_at), 0)::BIGINT AS units_after
FROM changes c LEFT JOIN basket_lines l
  ON l.product_id = c.product_id AND ordered_at >= changed_at - INTERVAL 7 DAY AND ordered_at < changed_at + INTERVAL 7 DAY
GROUP BY ALL"""

DAILY_STOCK_TIME_SQL = "WITH versions AS (" + PRICE_EVENT_HISTORY_SQL + """),
spans AS (SELECT product_id, availability, valid_from,
                 least(coalesce(valid_to, TIMESTAMP '2025-03-23'), TIMESTAMP '2025-03-23') AS until FROM versions),
days AS (SELECT *, unnest(generate_series(date_trunc('day', valid_from), until, INTERVAL 1 DAY)) AS midnight
         FROM spans WHERE valid_from < until),
cut AS (SELECT product_id, midnight::DATE AS stock_date, availability,
               date_diff('microsecond', greatest(valid_from, midnight), least(until, midnight + INTERVAL 1 DAY)) AS n FROM days)
SELECT product_id, stock_date, sum(n) / 1e6 AS listed_seconds,
       coalesce(sum(n) FILTER (WHERE availability = 'OutOfStock'), 0) / 1e6 AS out_of_stock_seconds
FROM cut GROUP BY ALL HAVING sum(n) > 0"""
