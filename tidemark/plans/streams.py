"""The stream jobs over the stored price feed and extract files.

Each job lets the first half of the feed land, runs until that is processed,
stops, lets the rest land and resumes from its checkpoint. Spark writes the
landing files, so their number follows the size of the feed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import scd2
from tidemark.plans import catalog_sql
from tidemark.plans.context import Catalog
from tidemark.sources.tables import new_folder
from tidemark.streaming import jobs


def _run_in_two_parts(feed: DataFrame, arrival: str, root: str, run: Callable[[str], object]) -> None:
    """Land ``feed`` in two parts, cut at the middle of its arrival times, and
    call ``run`` with the landing folder after each."""
    landing = f"{root}/landing"
    first, last = feed.agg(F.min(arrival), F.max(arrival)).first()
    middle = first + (last - first) / 2 if first else None
    early = F.coalesce(F.col(arrival) <= F.lit(middle), F.lit(True))  # without a time: with the first part
    for part in (early, ~early):
        feed.filter(part).write.mode("append").parquet(landing)
        run(landing)


def _price_job(spark: SparkSession, folder: str) -> str:
    root = new_folder(spark, "price-stream")
    _run_in_two_parts(Catalog(spark, folder).price_events, "arrival_ts", root,
                      lambda landing: jobs.run_price_events(spark, landing, root))
    return root


def price_event_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every price event once, however often it was delivered."""
    root = new_folder(spark, "dedup-stream")
    _run_in_two_parts(Catalog(spark, folder).price_events, "arrival_ts", root,
                      lambda landing: jobs.run_dedup(spark, landing, root))
    return jobs.distinct_events(spark, root)


def price_event_stream_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The latest price and availability of each product."""
    return jobs.latest_table(spark, _price_job(spark, folder))


def price_event_stream_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of price and availability per product."""
    return jobs.history_table(spark, _price_job(spark, folder))


def price_event_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events per hour of event time, without those that arrive too late."""
    return jobs.hourly_table(spark, _price_job(spark, folder))


def late_price_events(spark: SparkSession, folder: str) -> DataFrame:
    """The events that arrive too late for the hourly counts."""
    return jobs.late_table(spark, _price_job(spark, folder))


def stream_catalog_price_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose latest event price is not the catalog's."""
    latest = jobs.latest_table(spark, _price_job(spark, folder))
    return jobs.price_drift(latest, scd2.current_rows(Catalog(spark, folder).dimension()))


def extract_file_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The raw rows of all extract files, loaded as the files arrive."""
    root = new_folder(spark, "file-stream")
    _run_in_two_parts(Catalog(spark, folder).extract_files, "arrived_at", root,
                      lambda landing: jobs.run_file_ingest(spark, landing, root))
    return jobs.loaded_rows(spark, root)


# ---------------------------------------------------------------- reference SQL
# What the streams end with, stated in DuckDB SQL over the stored feed.

_DISTINCT_EVENTS = "d AS (SELECT DISTINCT * FROM price_events)"

PRICE_EVENT_DEDUP_SQL = "WITH " + _DISTINCT_EVENTS + " SELECT * FROM d"

PRICE_EVENT_LATEST_SQL = "WITH " + _DISTINCT_EVENTS + """,
last AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY event_ts DESC, event_id DESC) = 1)
SELECT product_id, price, upper(trim(currency, ' ')) AS currency, availability, event_ts, event_id
FROM last WHERE op <> 'delete'"""

PRICE_EVENT_HISTORY_SQL = "WITH " + _DISTINCT_EVENTS + """,
s AS (
  SELECT *, lag(op) OVER w AS p_op, lag(price) OVER w AS p_price, lag(availability) OVER w AS p_av,
         row_number() OVER w AS n
  FROM d WINDOW w AS (PARTITION BY product_id ORDER BY event_ts, event_id)
),
m AS (
  SELECT *, op = 'upsert' AND (n = 1 OR p_op = 'delete' OR price IS DISTINCT FROM p_price
                               OR availability IS DISTINCT FROM p_av) AS opens
  FROM s
),
b AS (SELECT *, CASE WHEN opens OR op = 'delete' THEN event_ts END AS bts FROM m)
SELECT product_id, price, availability, valid_from, valid_to, event_id FROM (
  SELECT *, event_ts AS valid_from,
         first_value(bts IGNORE NULLS) OVER (PARTITION BY product_id ORDER BY event_ts, event_id
                                             ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS valid_to
  FROM b
) WHERE opens"""

_FLAGGED = "WITH " + _DISTINCT_EVENTS + """,
inst AS (SELECT arrival_ts, max(event_ts) AS m FROM d GROUP BY arrival_ts),
seen AS (SELECT arrival_ts, max(m) OVER (ORDER BY arrival_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                AS max_seen_ts FROM inst),
flag AS (SELECT d.*, s.max_seen_ts, coalesce(d.event_ts < s.max_seen_ts - INTERVAL 2 HOUR, false) AS late
         FROM d JOIN seen s USING (arrival_ts))"""

PRICE_EVENT_HOURLY_SQL = _FLAGGED + """
SELECT date_trunc('hour', event_ts) AS window_start, date_trunc('hour', event_ts) + INTERVAL 1 HOUR AS window_end,
       count(*) AS events, count(DISTINCT product_id) AS products,
       count(*) FILTER (WHERE op = 'upsert') AS upserts, count(*) FILTER (WHERE op = 'delete') AS deletes
FROM flag WHERE NOT late GROUP BY 1, 2"""

LATE_PRICE_EVENTS_SQL = _FLAGGED + """
SELECT event_id, product_id, event_ts, arrival_ts, max_seen_ts FROM flag WHERE late"""

STREAM_PRICE_DRIFT_SQL = ("WITH RECURSIVE " + catalog_sql.dimension_sql()
                          + ", " + _DISTINCT_EVENTS + """,
last AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY event_ts DESC, event_id DESC) = 1),
live AS (SELECT * FROM last WHERE op <> 'delete' AND price IS NOT NULL)
SELECT l.product_id, CAST(CAST(l.price AS VARCHAR) AS DECIMAL(10,2)) AS event_price, c.price AS catalog_price,
       l.event_ts, CAST(CAST(CAST(l.price AS VARCHAR) AS DECIMAL(10,2)) - c.price AS DECIMAL(11,2)) AS diff
FROM live l JOIN dimension c ON c.product_id = l.product_id AND c.is_current
WHERE CAST(CAST(l.price AS VARCHAR) AS DECIMAL(10,2)) <> c.price""")
