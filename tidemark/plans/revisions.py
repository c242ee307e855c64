"""Jobs on how the histories came about: what each run knew, late extracts put
in their place, and a backup of every day."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import scd2
from tidemark.plans.context import Catalog
from tidemark.plans.daily import dimension_runs, snapshot_runs
from tidemark.plans.quality import backup_name
from tidemark.sources.tables import StepLog, copy_sets, copy_tables, new_folder, retire_copy_set, write_version

REPORTED_COLUMNS = ("surrogate_key", "product_id", "title", "category", "price", "valid_from", "valid_to", "is_current")


def reported_versions(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every state of every version with the dates between which it was what the
    dimension said.

    A row holds from ``known_from``, the run that wrote it, until before
    ``known_to``, the run that changed it next (NULL if none did). The rows known
    on a run's date are the dimension as that run left it, so old reports can be
    made again without a copy of the table. Only what each run opened or closed is
    read.
    """
    changes = None
    for day, state in dimension_runs(Catalog(spark, folder), root or new_folder(spark, "dimension-runs")):
        rows = state.changed().select(*REPORTED_COLUMNS, F.lit(day).alias("known_from"))
        changes = rows if changes is None else changes.unionByName(rows)
    following = F.lead("known_from").over(Window.partitionBy("surrogate_key").orderBy("known_from"))
    return changes.withColumn("known_to", following)


def changes_between(former: DataFrame, repaired: DataFrame) -> DataFrame:
    """Versions that differ, by ``surrogate_key``: ``action`` 'insert', 'update' or
    'delete' and the version as repaired, for 'delete' as it was."""
    one = former.select(F.col("surrogate_key").alias("k"), F.struct(*former.columns).alias("old"))
    two = repaired.select(F.col("surrogate_key").alias("k"), F.struct(*former.columns).alias("new"))
    action = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    both = one.join(two, "k", "full_outer").filter(~F.col("old").eqNullSafe(F.col("new")))
    return both.select(action.alias("action"), F.coalesce("new", "old").alias("v")).select("action", "v.*")


def with_changes(former: DataFrame, changes: DataFrame) -> DataFrame:
    """``former`` with the rows of :func:`changes_between` applied."""
    kept = former.join(changes.select("surrogate_key"), "surrogate_key", "left_anti").select(*former.columns)
    return kept.unionByName(changes.filter("action <> 'delete'").drop("action"))


def backfill(former: DataFrame, batches: DataFrame, late: list[date], first_date: date) -> DataFrame:
    """What a dimension that lacks the ``late`` dates needs to be as if they had
    come on time (see :func:`changes_between`).

    ``batches`` are the guarded batches of all dates. Only products seen on a late
    date can change; their histories alone are replayed and compared.
    """
    touched = batches.filter(F.col("extract_date").isin(late)).select("product_id").distinct()
    repaired = scd2.rebuild(batches.join(touched, "product_id", "left_semi"), first_date)
    return changes_between(former.join(touched, "product_id", "left_semi").select(*former.columns), repaired)


def late_extracts_repair(spark: SparkSession, folder: str, first_late: date = date(2025, 3, 8),
                         last_late: date = date(2025, 3, 12), root: str | None = None) -> DataFrame:
    """Merge all extracts but those from ``first_late`` to ``last_late``, then
    repair the dimension with these; returns what the repair changed.

    The repaired dimension and the changes are written first and published by one
    record, so a reader has the former table or the repaired one. Run again with
    the same ``root``, it finds the record and changes nothing.
    """
    cat, root = Catalog(spark, folder), root or new_folder(spark, "late-extracts")
    log, key = StepLog(spark, root), f"{first_late}-{last_late}"
    if not log.get(key, "repair"):
        late = [d for d in cat.dates if first_late <= d <= last_late]
        batches = spark.read.parquet(write_version(cat.guarded(), f"{root}/batches"))
        on_time = [d for d in cat.dates if d not in late]
        former = scd2.rebuild(batches.filter(F.col("extract_date").isin(on_time)), min(on_time))
        former = spark.read.parquet(write_version(former, f"{root}/dimension"))
        changes = write_version(backfill(former, batches, late, cat.first_date), f"{root}/changes")
        repaired = write_version(with_changes(former, spark.read.parquet(changes)), f"{root}/dimension")
        log.put(key, "repair", {"path": repaired, "changes": changes})
    return spark.read.parquet(log.get(key, "repair")["changes"])


def rotated_backups(spark: SparkSession, folder: str, keep_days: int = 7, root: str | None = None) -> DataFrame:
    """Back up raw rows, staging, dimension and snapshot after every daily run,
    and drop the backup of ``keep_days`` days before; returns the tables left:
    ``backup_name, table_name, n_rows``.

    A backup appears with its manifest, after all four tables are written, and
    goes by another manifest; so each is complete or absent. A date run again
    replaces its own backup only.
    """
    cat, root = Catalog(spark, folder), root or new_folder(spark, "rotation")
    dest = f"{root}/backups"
    snapshots = dict(snapshot_runs(cat, root))
    for day, state in dimension_runs(cat, root):
        copy_tables(spark, {"raw": cat.latest(day), "staging": cat.staged(day), "dimension": state.table(),
                            "snapshot": snapshots[day]}, dest, backup_name(day))
        old = day - timedelta(days=keep_days)
        if old in snapshots:
            retire_copy_set(spark, dest, backup_name(old))
    return copy_sets(spark, dest).withColumnRenamed("set_name", "backup_name")
