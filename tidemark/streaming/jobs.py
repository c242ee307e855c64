"""Structured Streaming jobs over landing folders.

Each run takes what has landed since the last one as one micro-batch. Files
must land in arrival order from one run to the next; inside a batch the order
of arrival is taken from the rows. Every job keeps a checkpoint, so a stopped job
started again with the same folders resumes after the last committed batch.

Micro-batches are handled in ``foreachBatch`` and may be repeated after a
failure. Each attempt at a batch writes to folders of its own and then a commit
record; readers use the first committed attempt of each batch
(:class:`BatchTables`), so a batch counts once and nothing written is removed.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import csv_extract as cx
from tidemark.sources.catalog import RAW_TABLE_COLUMNS
from tidemark.streaming import price_events as pe

FILE_SCHEMA = "file_name string, extract_date date, arrived_at timestamp_ntz, content string"
COMMIT_SCHEMA = "batch bigint, attempt string, committed_ns bigint"
HISTORY_SCHEMA = ("product_id bigint, price double, availability string, valid_from timestamp_ntz, "
                  "valid_to timestamp_ntz, event_id bigint")
LATE_SCHEMA = ("event_id bigint, product_id bigint, event_ts timestamp_ntz, arrival_ts timestamp_ntz, "
               "max_seen_ts timestamp_ntz")
PARTIAL_SCHEMA = "window_start timestamp_ntz, product_id bigint, events bigint, upserts bigint, deletes bigint"
HOURLY_SCHEMA = ("window_start timestamp_ntz, window_end timestamp_ntz, events bigint, products bigint, "
                 "upserts bigint, deletes bigint")
RAW_SCHEMA = ", ".join(f"`{n}` {t}" for n, t in cx.RAW_SCHEMA) + ", extract_date date, loaded_at timestamp_ntz"


@dataclass
class BatchTables:
    """Tables under ``root`` that one attempt at a micro-batch adds to."""

    spark: SparkSession
    root: str
    batch: int = -1
    attempt: str = field(default_factory=lambda: f"a-{uuid.uuid4().hex[:12]}")

    def _read(self, path: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _commits(self) -> DataFrame:
        """``batch, attempt``: the first committed attempt of each batch."""
        commits = self._read(f"{self.root}/_commits/*", COMMIT_SCHEMA)
        return commits.groupBy("batch").agg(F.min_by("attempt", F.struct("committed_ns", "attempt")).alias("attempt"))

    def write(self, rows: DataFrame, table: str) -> DataFrame:
        """Add this batch's rows of a table and return them as stored."""
        path = f"{self.root}/{table}/batch={self.batch}/attempt={self.attempt}"
        rows.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def commit(self) -> None:
        record = self.spark.createDataFrame([(self.batch, self.attempt, time.time_ns())], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/_commits/{self.batch}-{self.attempt}")

    def added(self, table: str, schema: str) -> DataFrame:
        """What all committed batches added to a table."""
        rows = self._read(f"{self.root}/{table}", f"{schema}, batch bigint, attempt string")
        return rows.join(self._commits(), ["batch", "attempt"], "left_semi").drop("batch", "attempt")

    def last(self, table: str, schema: str) -> DataFrame:
        """A table that every batch writes anew, as the last batch before this
        one left it (the last of all for a reader)."""
        commits = self._commits()
        if self.batch >= 0:
            commits = commits.filter(F.col("batch") < self.batch)
        found = commits.agg(F.max(F.struct("batch", "attempt")).alias("c")).first().c
        if found is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{table}/batch={found.batch}/attempt={found.attempt}")


def file_stream(spark: SparkSession, landing: str, schema: str) -> DataFrame:
    """A Parquet landing folder as a stream."""
    return spark.readStream.schema(schema).parquet(landing)


def _run(writer, root: str, name: str) -> None:
    writer.option("checkpointLocation", f"{root}/_checkpoints/{name}").trigger(
        availableNow=True).start().awaitTermination()


# ------------------------------------------------------------- price events


def _use_rocksdb(spark: SparkSession) -> None:
    # keyed state (seen event ids) lives in RocksDB, off the JVM heap
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def run_dedup(spark: SparkSession, landing: str, root: str) -> None:
    """Write each event once to a Parquet sink (state keyed by event_id)."""
    _use_rocksdb(spark)
    events = file_stream(spark, landing, pe.EVENT_SCHEMA).dropDuplicates(["event_id"])
    _run(events.writeStream.format("parquet").option("path", f"{root}/events"), root, "dedup")


def distinct_events(spark: SparkSession, root: str) -> DataFrame:
    """What :func:`run_dedup` has written."""
    return spark.read.schema(pe.EVENT_SCHEMA).parquet(f"{root}/events").select(*pe.EVENT_COLUMNS)


def _price_batch(root: str, delay_hours: int):
    def handle(batch: DataFrame, batch_id: int) -> None:
        tables = BatchTables(batch.sparkSession, root, batch_id)
        before = tables.added("log", pe.EVENT_SCHEMA)
        fresh = tables.write(batch.select(*pe.EVENT_COLUMNS), "log")

        # deletes stay in the table, or an older event that comes late would revive the product
        tables.write(pe.latest_per_product(tables.last("latest", pe.EVENT_SCHEMA).unionByName(fresh)), "latest")

        # products without new events keep their versions
        touched = fresh.select("product_id").distinct()
        events = before.join(touched, "product_id", "left_semi").unionByName(fresh)
        kept = tables.last("history", HISTORY_SCHEMA).join(touched, "product_id", "left_anti")
        tables.write(kept.unionByName(pe.version_history(events)), "history")

        seen = tables.last("seen", "event_ts timestamp_ntz")
        prior = seen.first().event_ts if seen.count() else None  # one row
        flagged = pe.with_lateness(fresh, delay_hours, prior)
        tables.write(flagged.filter("late").select("event_id", "product_id", "event_ts", "arrival_ts", "max_seen_ts"), "late")
        seen = tables.write(seen.unionByName(fresh.select("event_ts")).agg(F.max("event_ts").alias("event_ts")), "seen")

        # an hour is over when any further event in it would be late
        newest = seen.first().event_ts
        over = F.col("window_start") + F.expr(f"INTERVAL {delay_hours + 1} HOURS") <= F.lit(newest).cast("timestamp_ntz")
        counts = tables.last("open_hours", PARTIAL_SCHEMA).unionByName(pe.hourly_partials(flagged.filter(~F.col("late"))))
        tables.write(pe.hourly_counts(counts.filter(over)), "hours")
        tables.write(pe.merged_partials(counts.filter(F.coalesce(~over, F.lit(True)))), "open_hours")
        tables.commit()
    return handle


def run_price_events(spark: SparkSession, landing: str, root: str, delay_hours: int = 2) -> None:
    """Bring the tables of the price feed up to date with ``landing``, each
    event_id counted once: the latest event per product, the versions of products
    with new events, late events, and each hour's counts once they are final."""
    _use_rocksdb(spark)
    stream = file_stream(spark, landing, pe.EVENT_SCHEMA).dropDuplicates(["event_id"])
    _run(stream.writeStream.foreachBatch(_price_batch(root, delay_hours)), root, "price_events")


def latest_table(spark: SparkSession, root: str) -> DataFrame:
    """The latest price per product, without deleted products."""
    return pe.live_prices(BatchTables(spark, root).last("latest", pe.EVENT_SCHEMA))


def history_table(spark: SparkSession, root: str) -> DataFrame:
    """The versions of every product; late events take their place by event time."""
    return BatchTables(spark, root).last("history", HISTORY_SCHEMA)


def late_table(spark: SparkSession, root: str) -> DataFrame:
    """The events that came too late for their hour's counts."""
    return BatchTables(spark, root).added("late", LATE_SCHEMA)


def hourly_table(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the hours that are over, and so far of those still open."""
    tables = BatchTables(spark, root)
    return tables.added("hours", HOURLY_SCHEMA).unionByName(
        pe.hourly_counts(tables.last("open_hours", PARTIAL_SCHEMA)))


def price_drift(latest: DataFrame, current: DataFrame) -> DataFrame:
    """Products in both the latest event prices and the current catalog whose
    event price, rounded half up to cents, differs from the catalog price
    (events without a price are left out): ``product_id, event_price,
    catalog_price, event_ts, diff``."""
    event_price = F.col("price").cast("decimal(10,2)")
    joined = latest.filter(F.col("price").isNotNull()).select(
        "product_id", event_price.alias("event_price"), "event_ts").join(
        current.select("product_id", F.col("price").alias("catalog_price")), "product_id")
    return joined.filter(F.col("event_price") != F.col("catalog_price")).select(
        "product_id", "event_price", "catalog_price", "event_ts",
        (F.col("event_price") - F.col("catalog_price")).alias("diff"))


# ------------------------------------------------------------- extract files


def _file_batch(root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        tables = BatchTables(batch.sparkSession, root, batch_id)
        arrivals = batch.select("file_name", "arrived_at")
        parsed = cx.parse_files(batch.select("file_name", "extract_date", "content"))
        heads = cx.describe_headers(parsed)
        tables.write(heads.filter(~F.col("accepted")).select("file_name", "extract_date", "missing_columns"),
                     "rejected_files")
        text = cx.records(cx.accepted_files(parsed)).join(arrivals, "file_name")
        rows = cx.coerce_raw_types(text).withColumn("loaded_at", F.col("arrived_at"))
        tables.write(rows.select(*RAW_TABLE_COLUMNS), "raw")
        tables.commit()
    return handle


def run_file_ingest(spark: SparkSession, landing: str, root: str) -> None:
    """Load the extract files that have landed, each exactly once across restarts."""
    stream = file_stream(spark, landing, FILE_SCHEMA)
    _run(stream.writeStream.foreachBatch(_file_batch(root)), root, "extract_files")


def loaded_rows(spark: SparkSession, root: str) -> DataFrame:
    """The raw rows of all files loaded so far."""
    return BatchTables(spark, root).added("raw", RAW_SCHEMA).select(*RAW_TABLE_COLUMNS)
