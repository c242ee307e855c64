"""The sales fact table: every order line with the product version it was sold as.

Each night's run adds the lines of the day, matched with the dimension as that
night's run left it. A change that the catalog reports late starts before lines
which earlier runs have matched, so each run also corrects those.

A run writes only what it adds and corrects, in one folder that a record
publishes. The table is the last key of every line over all runs.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import asof
from tidemark.plans.context import Catalog
from tidemark.plans.daily import Dimension, dimension_runs
from tidemark.sources.tables import StepLog, new_folder, write_version

ADDED, CORRECTED = "added", "corrected"
LINE_COLUMNS = ("line_id", "product_id", "ordered_at")


@dataclass(frozen=True)
class SalesFacts:
    """The fact table as the last of ``runs`` left it; ``runs`` are the folders
    that all runs so far wrote, in order."""

    spark: SparkSession
    runs: tuple[str, ...]

    def _rows(self) -> DataFrame:
        # a run that found no line leaves a folder without files, so the columns are named here
        schema = "run_date date, line_id bigint, old_key string, new_key string, part string"
        return self.spark.read.schema(schema).option("basePath", self.runs[0].rsplit("/", 1)[0]).parquet(*self.runs)

    def table(self) -> DataFrame:
        """``line_id, surrogate_key``, NULL where no version matches."""
        return self._rows().groupBy("line_id").agg(F.max_by("new_key", "run_date").alias("surrogate_key"))

    def corrections(self) -> DataFrame:
        """``run_date, line_id, old_key, new_key`` of every line that a run corrected."""
        return self._rows().filter(F.col("part") == CORRECTED).select("run_date", "line_id", "old_key", "new_key")


def run_rows(lines: DataFrame, dimension: Dimension, day: date, before: date | None, first_day: date) -> DataFrame:
    """What the run of ``day`` adds and corrects, given the date of the run
    ``before`` it (None for the first) and the day of the first line."""
    ordered = F.to_date("ordered_at")
    fresh = lines.filter((ordered <= F.lit(day)) & (ordered > F.lit(before) if before else F.lit(True)))
    # only the first run takes lines of many days at once
    added = asof.as_of_join(fresh, dimension.table(), "product_id", "ordered_at", {"surrogate_key": "new_key"},
                            None if before else 0.01)
    rows = added.withColumns({"old_key": F.lit(None).cast("string"), "part": F.lit(ADDED)})
    if before:
        changed = dimension.changed()
        corrected = asof.rematched(lines, changed.filter("is_current"), changed.filter("NOT is_current"), "product_id",
                                   "ordered_at", "surrogate_key", first_day, before)
        rows = rows.unionByName(corrected.withColumn("part", F.lit(CORRECTED)))
    return rows.select(F.lit(day).alias("run_date"), "line_id", "old_key", "new_key", "part")


def sales_runs(catalog: Catalog, root: str, until: date | None = None) -> list[tuple[date, SalesFacts]]:
    """Run the dimension and the fact table for every extract date (or those up to
    ``until``); returns the fact table after each run. A date whose record is found is not run again."""
    spark, log, states, before = catalog.spark, StepLog(catalog.spark, root), [], None
    lines = catalog.basket_lines.select(*LINE_COLUMNS)
    first_day = lines.agg(F.to_date(F.min("ordered_at"))).first()[0] or catalog.first_date
    for day, dimension in dimension_runs(catalog, root, until):
        done = log.get(str(day), "sales")
        if not done:
            rows = run_rows(lines, dimension, day, before, first_day)
            log.put(str(day), "sales", {"path": write_version(rows, f"{root}/sales", ["part"], "run=")})
            done = log.get(str(day), "sales")
        earlier = states[-1][1].runs if states else ()
        states.append((day, SalesFacts(spark, (*earlier, done["path"]))))
        before = day
    return states


def sales_corrections(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the sales fact table night by night; returns the lines whose product
    version only a later run revealed: ``run_date, line_id, old_key, new_key``."""
    return sales_runs(Catalog(spark, folder), root or new_folder(spark, "sales-facts"))[-1][1].corrections()
