"""Catalog jobs on the log of daily prices from before the loaded extracts."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.money import to_money
from tidemark.plans import catalog_sql as sql
from tidemark.plans.context import Catalog


def usable_price() -> Column:
    """The logged price, NULL unless it is a number above 0."""
    return F.when((F.col("price") > 0) & ~F.isnan("price"), F.col("price"))


def promotions(log: DataFrame, first: date, days: int = 30) -> DataFrame:
    """Each promotion from ``first`` on with its lowest price and the lowest price
    of the ``days`` days before it.

    A day counts as promoted if any of its rows says so, as normal if none does
    and one denies it. A promotion is a run of promoted days without a normal day
    between them: they all have the same number of normal days before them. One
    shuffle on the product serves every step; a product has a row a day.
    """
    daily = log.repartition("product_id").groupBy("product_id", "extract_date").agg(
        F.max("on_promotion").alias("promoted"), F.min(usable_price()).alias("low"))
    by_day = Window.partitionBy("product_id").orderBy(F.unix_date("extract_date"))
    marked = daily.withColumns({
        "prior": F.min("low").over(by_day.rangeBetween(-days, -1)),
        "normal_before": F.count_if(~F.col("promoted")).over(by_day)})
    runs = marked.filter("promoted").groupBy("product_id", "normal_before").agg(
        F.min("extract_date").alias("first_date"), F.max("extract_date").alias("last_date"),
        F.min("low").alias("promotion_price"), F.min_by(F.struct("prior"), "extract_date")["prior"].alias("prior_price"))
    return runs.filter(F.col("first_date") >= F.lit(first)).select(
        "product_id", "first_date", "last_date", "promotion_price", "prior_price",
        (F.col("promotion_price") < F.col("prior_price")).alias("is_reduction"))


def promotion_prior_prices(spark: SparkSession, folder: str, first: date = date(2024, 12, 31)) -> DataFrame:
    """The logged promotions against the lowest price of the 30 days before, to
    find those that lowered nothing. ``first`` leaves out promotions for which the
    log does not reach back far enough."""
    return promotions(Catalog(spark, folder).table("price_log"), first)


def price_periods(log: DataFrame, dimension: DataFrame, start: datetime) -> DataFrame:
    """One history of prices: logged ones before ``start``, the dimension's from
    then on. A price holds until the product's next observation of another one.
    Logged days whose prices differ say nothing."""
    money = to_money(usable_price())
    logged = (log.filter(F.col("extract_date") < F.lit(start).cast("date")).groupBy("product_id", "extract_date")
                 .agg(F.min(money).alias("price"), F.max(money).alias("high")).filter("price = high")
                 .select("product_id", "price", F.col("extract_date").cast("timestamp_ntz").alias("valid_from")))
    since = F.lit(start).cast("timestamp_ntz")
    versions = dimension.filter(F.col("valid_to").isNull() | (F.col("valid_to") > since)).select(
        "product_id", "price", F.greatest("valid_from", since).alias("valid_from"))
    by_time = Window.partitionBy("product_id").orderBy("valid_from")
    changed = logged.unionByName(versions).withColumn("before", F.lag("price").over(by_time)).filter(
        "before IS NULL OR before <> price")
    return changed.select("product_id", "price", "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"))


def prices_since_log(spark: SparkSession, folder: str, start: datetime = datetime(2025, 3, 1)) -> DataFrame:
    """Each product's price over time, from the first logged day to now."""
    cat = Catalog(spark, folder)
    return price_periods(cat.table("price_log"), cat.dimension(), start)


# ---------------------------------------------------------------- reference SQL
# What each job above returns, stated in DuckDB SQL over the stored tables.

_USABLE = "CASE WHEN price > 0 AND NOT isnan(price) THEN price END"
_MONEY = f"CAST(CAST({_USABLE} AS VARCHAR) AS DECIMAL(10,2))"

PROMOTION_PRIOR_PRICES_SQL = f"""WITH d AS (
  SELECT product_id, extract_date AS day, bool_or(on_promotion) AS promoted, min({_USABLE}) AS low
  FROM price_log GROUP BY ALL),
starts AS (
  SELECT p.product_id, p.day AS first_date,
         (SELECT min(day) FROM d n WHERE n.product_id = p.product_id AND n.day > p.day AND NOT n.promoted) AS ended
  FROM d p WHERE p.promoted AND coalesce(NOT (
    SELECT arg_max(q.promoted, q.day) FROM d q WHERE q.product_id = p.product_id AND q.day < p.day AND q.promoted IS NOT NULL),
    true)),
runs AS (
  SELECT s.product_id, first_date, max(d.day) FILTER (WHERE promoted) AS last_date,
         min(low) FILTER (WHERE promoted) AS promotion_price
  FROM starts s JOIN d ON d.product_id = s.product_id AND d.day >= first_date AND (ended IS NULL OR d.day < ended)
  WHERE first_date >= '2024-12-31' GROUP BY s.product_id, first_date),
priced AS (
  SELECT r.product_id, first_date, last_date, promotion_price, min(b.low) AS prior_price
  FROM runs r LEFT JOIN d b ON b.product_id = r.product_id AND b.day BETWEEN first_date - 30 AND first_date - 1
  GROUP BY ALL)
SELECT *, promotion_price < prior_price AS is_reduction FROM priced"""

PRICES_SINCE_LOG_SQL = "WITH RECURSIVE " + sql.dimension_sql() + f""",
logged AS (
  SELECT product_id, extract_date::TIMESTAMP AS moment, min({_MONEY}) AS price
  FROM price_log WHERE extract_date < '2025-03-01' AND {_USABLE} IS NOT NULL
  GROUP BY ALL HAVING count(DISTINCT {_MONEY}) = 1),
seen AS (
  SELECT * FROM logged UNION ALL
  SELECT product_id, greatest(valid_from, TIMESTAMP '2025-03-01'), price FROM dimension
  WHERE valid_to IS NULL OR valid_to > '2025-03-01'),
changed AS (SELECT * FROM seen
            QUALIFY lag(price) OVER (PARTITION BY product_id ORDER BY moment) IS DISTINCT FROM price)
SELECT product_id, price, moment AS valid_from, lead(moment) OVER (PARTITION BY product_id ORDER BY moment) AS valid_to FROM changed"""
