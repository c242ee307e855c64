"""The daily history runs, replayed date by date.

Each run merges one date's guarded batch into the dimension (or the snapshot).
The step is recorded in a :class:`~tidemark.sources.tables.StepLog` only after all
it writes is complete, so a stopped replay restarts where it stopped and a
finished date is never applied twice.

A run of the dimension writes one folder: the versions it kept, opened and
closed and the rows it refused. The dimension is the open versions of the last
run and the closed ones of all runs, so closed history is written once and never
copied, and each earlier state stays readable.

Most products do not change from one day to the next. So a run first finds those
that do, from a few short columns, and merges only their rows; the versions of all
others are copied as they are, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import cleaning, scd2, snapshot
from tidemark.plans.context import Catalog
from tidemark.sources.tables import StepLog, write_version

# What a run of the dimension writes, one folder for each part.
RUN_SCHEMA = (
    "surrogate_key string, product_id bigint, title string, category string, brand string, price decimal(10,2), "
    "description string, url string, availability string, currency string, created_at timestamp_ntz, "
    "updated_at timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean, uniq_id string, "
    "reason string, part string")
REFUSED_COLUMNS = ("product_id", "reason", "title", "category", "brand", "price", "description", "url", "availability",
                   "currency", "created_at", "updated_at", "uniq_id")


@dataclass(frozen=True)
class Dimension:
    """The dimension as the last of ``runs`` left it; ``runs`` are the folders
    that all runs so far wrote, in order."""

    spark: SparkSession
    runs: tuple[str, ...] = ()

    def _part(self, runs: tuple[str, ...], *parts: str) -> DataFrame:
        base = runs[0].rsplit("/", 1)[0]
        rows = self.spark.read.schema(RUN_SCHEMA).option("basePath", base).parquet(*runs)
        return rows.filter(F.col("part").isin(*parts))

    def open_versions(self) -> DataFrame:
        return self._part(self.runs[-1:], scd2.KEPT, scd2.OPENED).select(*scd2.DIMENSION_COLUMNS)

    def changed(self) -> DataFrame:
        """Versions that the last run opened or closed, as it left them."""
        return self._part(self.runs[-1:], scd2.OPENED, scd2.CLOSED).select(*scd2.DIMENSION_COLUMNS)

    def refused(self) -> DataFrame:
        """Rows that the last run refused, with the reason."""
        return self._part(self.runs[-1:], scd2.REFUSED).select(*REFUSED_COLUMNS)

    def table(self) -> DataFrame:
        closed = self._part(self.runs, scd2.CLOSED).select(*scd2.DIMENSION_COLUMNS)
        return closed.unionByName(self.open_versions())

    def after(self, batch: DataFrame, root: str) -> str:
        """Write the run of a :func:`~tidemark.operators.cleaning.marked_batch` that
        follows; return its folder. Rows of repeated products are refused."""
        fit = batch.filter(~F.col("repeated"))
        merged = self._merged(fit, root) if self.runs else scd2.first_batch(fit)
        repeated = scd2.refused_rows(batch.filter("repeated"), "repeated_product")
        return write_version(merged.unionByName(repeated), f"{root}/dimension", ["part"], "run=")

    def _merged(self, batch: DataFrame, root: str) -> DataFrame:
        current = self.open_versions()
        moving = self.spark.read.parquet(write_version(scd2.moving_keys(current, batch), f"{root}/moving"))
        merged = scd2.merge_batch(*[rows.join(moving, "product_id", "left_semi") for rows in (current, batch)])
        kept = current.join(moving, "product_id", "left_anti")
        return merged.unionByName(kept.withColumns({"part": F.lit(scd2.KEPT), "reason": F.lit(None).cast("string")}))


def from_table(spark: SparkSession, table: DataFrame, root: str) -> str:
    """Write a whole dimension as the first run's folder; return it."""
    part = F.when(F.col("is_current"), scd2.OPENED).otherwise(scd2.CLOSED)
    return write_version(table.withColumns({"part": part, "reason": F.lit(None).cast("string")}), f"{root}/dimension",
                         ["part"], "run=")


def write_snapshot(before: DataFrame | None, batch: DataFrame, run_ts, root: str) -> str:
    """Write the snapshot after the run of a guarded ``batch`` on the snapshot
    ``before``; return its path."""
    batch = snapshot.snapshot_batch(batch)
    if before is None:
        return write_version(snapshot.apply_batch(None, batch, run_ts), f"{root}/snapshot")
    moving = batch.sparkSession.read.parquet(write_version(snapshot.moving_keys(before, batch), f"{root}/moving"))
    merged = snapshot.apply_batch(*[rows.join(moving, "product_id", "left_semi") for rows in (before, batch)], run_ts)
    return write_version(merged.unionByName(before.join(moving, "product_id", "left_anti")), f"{root}/snapshot")


def _marked_batches(catalog: Catalog, root: str, until=None) -> DataFrame:
    """All batches of a replay, computed together and written partitioned by
    date (recorded, so a restart reuses them); each run then reads its own date's
    partition only."""
    log = StepLog(catalog.spark, root)
    key = str(until or catalog.last_date)
    if not log.get(key, "batches"):
        staged = catalog.staged()
        if until is not None:
            staged = staged.filter(F.col("extract_date") <= F.lit(until))
        several = catalog.spark.read.parquet(write_version(cleaning.several_rows(staged), f"{root}/several"))
        log.put(key, "batches", {"path": write_version(cleaning.marked_batch(staged, several), f"{root}/batches",
                                                       partition_by=["extract_date"])})
    return catalog.spark.read.parquet(log.get(key, "batches")["path"])


def _dates(catalog: Catalog, until, dates) -> list:
    return [(d, ts) for d, ts in catalog.runs if (until is None or d <= until) and (dates is None or d in dates)]


def dimension_runs(catalog: Catalog, root: str, until=None, dates=None) -> list[tuple]:
    """Apply every date's batch (or those of ``dates``) to the dimension in date
    order; returns ``(date, Dimension)`` after each run."""
    log, states, batches = StepLog(catalog.spark, root), [], None
    state = Dimension(catalog.spark)
    for date, _ in _dates(catalog, until, dates):
        done = log.get(str(date), "dimension")
        if not done:
            batches = batches or _marked_batches(catalog, root, until)
            log.put(str(date), "dimension", {"path": state.after(batches.filter(F.col("extract_date") == F.lit(date)), root)})
            done = log.get(str(date), "dimension")
        state = Dimension(catalog.spark, (*state.runs, done["path"]))
        states.append((date, state))
    return states


def snapshot_runs(catalog: Catalog, root: str, until=None) -> list[tuple]:
    """Apply every date's batch to the snapshot in date order; returns
    ``(date, snapshot)`` after each run, each a table of its own."""
    spark, log, states, batches, before = catalog.spark, StepLog(catalog.spark, root), [], None, None
    for date, run_ts in _dates(catalog, until, None):
        done = log.get(str(date), "snapshot")
        if not done:
            batches = batches or _marked_batches(catalog, root, until)
            batch = batches.filter((F.col("extract_date") == F.lit(date)) & ~F.col("repeated"))
            log.put(str(date), "snapshot", {"path": write_snapshot(before, batch, run_ts, root)})
            done = log.get(str(date), "snapshot")
        before = spark.read.parquet(done["path"])
        states.append((date, before))
    return states


def replay_dimension(catalog: Catalog, root: str, until=None) -> DataFrame:
    """The dimension after all daily runs."""
    return dimension_runs(catalog, root, until)[-1][1].table()


def replay_snapshot(catalog: Catalog, root: str, until=None) -> DataFrame:
    """The snapshot after all daily runs."""
    return snapshot_runs(catalog, root, until)[-1][1]
