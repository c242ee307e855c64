"""The product catalog as one configuration of the operators.

:class:`Catalog` reads the stored tables of one folder and exposes the derived
tables every job starts from: the latest load attempt of each date, staging,
guarded batches and the two histories. Everything is a lazy DataFrame except
the run schedule (one row per extract date).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import cleaning, scd2, snapshot
from tidemark.sources.catalog import batch_dates, scan_latest_batches
from tidemark.sources.tables import new_folder, read_table, write_version


class Catalog:
    """Tables of the product catalog stored under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def raw(self) -> DataFrame:
        return self.table("catalog_rows")

    @property
    def extract_files(self) -> DataFrame:
        return self.table("extract_files")

    @property
    def price_events(self) -> DataFrame:
        return self.table("price_events")

    @property
    def basket_lines(self) -> DataFrame:
        return self.table("basket_lines")

    @property
    def quality_rules(self) -> DataFrame:
        return self.table("quality_rules")

    # -- schedule

    @cached_property
    def runs(self) -> list:
        """``(extract_date, run_ts)`` of every loaded date, ascending."""
        return batch_dates(self.raw)

    @property
    def dates(self) -> list:
        return [d for d, _ in self.runs]

    @property
    def first_date(self):
        return self.runs[0][0]

    @property
    def last_date(self):
        return self.runs[-1][0]

    @property
    def previous_date(self):
        return self.runs[-2][0]

    def run_ts(self, date):
        return dict(self.runs)[date]

    def runs_frame(self, until=None) -> DataFrame:
        rows = [(d, ts) for d, ts in self.runs if until is None or d <= until]
        return self.spark.createDataFrame(rows, "extract_date date, run_ts timestamp_ntz")

    # -- derived tables

    def latest(self, date=None) -> DataFrame:
        """Raw rows of the latest load attempt of each date (or of ``date``)."""
        raw = self.raw if date is None else self.raw.filter(F.col("extract_date") == F.lit(date))
        return scan_latest_batches(raw)

    def staged(self, date=None) -> DataFrame:
        return cleaning.clean_products(self.latest(date))

    def guarded(self, date=None, until=None) -> DataFrame:
        """Guarded batches, one row per date and product.

        Staging is hash-partitioned on the product key before guarding, so the
        guard and any later per-product work (history fold, windows) share one
        shuffle.
        """
        staged = self.staged(date)
        if until is not None:
            staged = staged.filter(F.col("extract_date") <= F.lit(until))
        return cleaning.guarded_batch(staged.repartition("product_id"))

    def dimension_fold(self, until=None, null_safe: bool = False) -> DataFrame:
        spec = scd2.HistorySpec(null_safe=null_safe)
        return scd2.fold_batches(self.guarded(until=until), self.first_date, spec)

    def dimension(self, until=None, null_safe: bool = False) -> DataFrame:
        """The dimension after the run of ``until`` (default: the last date)."""
        spec = scd2.HistorySpec(null_safe=null_safe)
        return scd2.versions(self.dimension_fold(until, null_safe), spec)

    @cached_property
    def written_dimension(self) -> DataFrame:
        """The dimension after the last date, written once: for jobs that read it
        several times, or join it so that Spark should know its size."""
        return self.spark.read.parquet(write_version(self.dimension(), new_folder(self.spark, "dimension")))

    def snapshot(self, until=None) -> DataFrame:
        """The snapshot after the run of ``until`` (default: the last date)."""
        batches = snapshot.snapshot_batch(self.guarded(until=until))
        return snapshot.rebuild(batches, self.runs_frame(until))
