"""The daily catalog job: ingest, clean, merge histories, test, validate, back up.

Each day runs its steps in order: load (extract and load the day's files into
its raw table), transform (clean, then merge into the dimension), test (the
assertion suite), snapshot, validate (the quality gate) and backup (only when
the gate has no error). Every step writes new tables and records itself in the
job's :class:`~tidemark.sources.tables.StepLog` only when they are complete, so:

* a job stopped after any step restarts at the next one and ends in the same
  state as an uninterrupted run;
* running a finished day again changes nothing;
* no reader sees a partly written table: readers go through the step records.

:mod:`tidemark.plans.schedule` runs the same steps so that a failure stops the day.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import assertions, cleaning, gate
from tidemark.plans.context import Catalog
from tidemark.plans.daily import Dimension, from_table, write_snapshot
from tidemark.plans.ingest import MissingExtract, incoming_dates, ingest_day, missing_dates
from tidemark.sources.tables import StepLog, copy_tables, new_folder, write_version

STEPS = ("load", "transform", "test", "snapshot", "validate", "backup")


class StopRequested(RuntimeError):
    """Raised to stop a job after a given step (used to exercise restarts)."""


@dataclass
class DailyJob:
    """The daily job over one catalog folder, keeping its tables under ``root``.

    Each step is a method of its name that takes the date and does nothing if its
    record exists.
    """

    spark: SparkSession
    catalog: Catalog
    root: str

    def __post_init__(self):
        self.log = StepLog(self.spark, self.root)
        self._dates = None

    def _path(self, date, step: str) -> str | None:
        rec = self.log.get(str(date), step)
        return rec.get("path") if rec else None

    def _table(self, date, step: str) -> DataFrame:
        return self.spark.read.parquet(self._path(date, step))

    def seed(self) -> None:
        """The starting dimension and snapshot: the histories after the last
        loaded extract date, written once."""
        cat = self.catalog
        key = str(cat.last_date)
        if not self.log.get(key, "seed"):
            self.log.put(key, "seed", {"dimension": from_table(self.spark, cat.dimension(), self.root),
                                       "snapshot": write_version(cat.snapshot(), f"{self.root}/snapshot")})

    def _days(self, until) -> list:
        """The days after the last loaded extract date, up to ``until``."""
        last = self.catalog.last_date
        return [last + timedelta(days=i) for i in range(1, (until - last).days + 1)]

    def dimension(self, date) -> Dimension:
        """The dimension as it stood at the end of ``date``."""
        seed = self.log.get(str(self.catalog.last_date), "seed")["dimension"]
        runs = [self._path(d, "transform") for d in self._days(date)]
        return Dimension(self.spark, (seed, *[r for r in runs if r]))

    def snapshot_table(self, date) -> DataFrame:
        """The snapshot as it stood at the end of ``date``."""
        path = self.log.get(str(self.catalog.last_date), "seed")["snapshot"]
        for d in self._days(date):
            path = self._path(d, "snapshot") or path
        return self.spark.read.parquet(path)

    def dates(self) -> list:
        if self._dates is None:
            self._dates = incoming_dates(self.catalog.extract_files)
        return self._dates

    # -- steps

    def load(self, date) -> None:
        ingest_day(self.spark, self.catalog.extract_files, date, self.root, self.log)

    def transform(self, date) -> None:
        """Clean the day's raw rows and merge them into the dimension. The batch is
        written once; the snapshot uses it too."""
        key, read = str(date), self.spark.read.parquet
        if not self.log.get(key, "transform"):
            staged = write_version(cleaning.clean_products(self._table(date, "load")), f"{self.root}/staging/{key}")
            batch = write_version(cleaning.marked_batch(read(staged)), f"{self.root}/batches/{key}")
            run = self.dimension(date - timedelta(days=1)).after(read(batch), self.root)
            self.log.put(key, "transform", {"path": run, "staging": staged, "batch": batch})

    def staging(self, date) -> DataFrame:
        return self.spark.read.parquet(self.log.get(str(date), "transform")["staging"])

    def test(self, date) -> None:
        key = str(date)
        if not self.log.get(key, "test"):
            tables = {"raw": self._table(date, "load"), "staging": self.staging(date),
                      "dimension": self.dimension(date).table()}
            report = assertions.run_assertions(self.spark, tables, self.catalog.quality_rules)
            self.log.put(key, "test", {"path": write_version(report, f"{self.root}/assertions/{key}")})

    def snapshot(self, date) -> None:
        key = str(date)
        if not self.log.get(key, "snapshot"):
            batch = self.spark.read.parquet(self.log.get(key, "transform")["batch"]).filter(~F.col("repeated"))
            # not taken from the rows: accepted files may hold none
            run_ts = datetime.fromisoformat(self.log.get(key, "load")["loaded_at"])
            before = self.snapshot_table(date - timedelta(days=1))
            self.log.put(key, "snapshot", {"path": write_snapshot(before, batch, run_ts, self.root)})

    def validate(self, date) -> None:
        key = str(date)
        if not self.log.get(key, "validate"):
            path = write_version(gate.quality_gate(self.dimension(date).table()), f"{self.root}/gate/{key}")
            errors = self.spark.read.parquet(path).filter(F.col("status") == "error").count()
            self.log.put(key, "validate", {"path": path, "errors": errors})

    def backup(self, date) -> None:
        key = str(date)
        if not self.log.get(key, "backup"):
            errors = int(self.log.get(key, "validate")["errors"])
            if errors == 0:
                name = date.strftime("%Y%m%d")
                copy_tables(self.spark, {"raw": self._table(date, "load"), "staging": self.staging(date),
                                         "dimension": self.dimension(date).table(), "snapshot": self.snapshot_table(date)},
                            f"{self.root}/backups", name)
                self.log.put(key, "backup", {"backup": name})
            else:
                self.log.put(key, "backup", {"backup": None, "skipped": f"gate reported {errors} errors"})

    # -- runs

    def run_day(self, date, stop_after: str | None = None) -> None:
        for step in STEPS:
            getattr(self, step)(date)
            if stop_after == step:
                raise StopRequested(f"stopped after {step} of {date}")

    def run(self, stop_at: tuple | None = None) -> DataFrame:
        """Run every incoming date in order; ``stop_at = (date, step)`` stops
        the job right after that step. A day without files, counted from the last
        loaded extract on, fails before anything runs."""
        missing = missing_dates([self.catalog.last_date, *self.dates()])
        if missing:
            raise MissingExtract(f"no extract file for {', '.join(map(str, missing))}")
        self.seed()
        for d in self.dates():
            self.run_day(d, stop_at[1] if stop_at and stop_at[0] == d else None)
        return self.dimension(self.dates()[-1]).table()


def daily_run(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run the daily job for every incoming extract date; return the dimension
    after the last one."""
    job = DailyJob(spark, Catalog(spark, folder), root or new_folder(spark, "daily"))
    return job.run()


def daily_run_with_restart(spark: SparkSession, folder: str, stop_date_index: int = -1,
                           stop_step: str = "snapshot") -> DataFrame:
    """Run the daily job, stop it after ``stop_step`` of one day, start it
    again, then run the finished job once more; the result equals an
    uninterrupted run."""
    job = DailyJob(spark, Catalog(spark, folder), new_folder(spark, "daily"))
    stop_date = job.dates()[stop_date_index]
    try:
        job.run(stop_at=(stop_date, stop_step))
    except StopRequested:
        pass
    job.run()
    return job.run()
