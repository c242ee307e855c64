"""The daily job: restarts, reruns, backups and restores."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tidemark.plans import quality
from tidemark.plans.context import Catalog
from tidemark.plans.run import DailyJob, StopRequested
from tidemark.sources.tables import copy_tables, new_folder, read_copy_set


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def tables_of(job: DailyJob) -> dict:
    spark, out = job.spark, {}
    for d in job.dates():
        for step in ("load", "transform", "test", "snapshot", "validate"):
            df = spark.read.parquet(job._path(d, step))
            out[(str(d), step)] = df.select(*sorted(df.columns))
    return out


@pytest.fixture(scope="module")
def finished(spark):
    job = DailyJob(spark, Catalog(spark, data_dir("sf0.001")), new_folder(spark, "daily-test"))
    job.run()
    return job


@pytest.mark.parametrize("day,step", [(0, "transform"), (1, "snapshot")])
def test_restart_after_a_stop_equals_an_uninterrupted_run(spark, finished, day, step):
    job = DailyJob(spark, Catalog(spark, data_dir("sf0.001")), new_folder(spark, "daily-test"))
    with pytest.raises(StopRequested):
        job.run(stop_at=(job.dates()[day], step))
    result = job.run()
    expected = tables_of(finished)
    for key, df in tables_of(job).items():
        assert same(df, expected[key]), key
    assert same(result, finished.run())


def test_rerunning_a_finished_job_changes_nothing(spark, finished):
    before = {d: sorted(finished.log.completed(str(d))) for d in finished.dates()}
    paths = {(d, s): finished._path(d, s) for d in finished.dates() for s in ("load", "transform", "snapshot")}
    finished.run()
    assert {d: sorted(finished.log.completed(str(d))) for d in finished.dates()} == before
    assert {(d, s): finished._path(d, s) for d in finished.dates() for s in ("load", "transform", "snapshot")} == paths


def test_backup_only_after_a_passing_gate(spark, finished):
    for d in finished.dates():
        errors = int(finished.log.get(str(d), "validate")["errors"])
        backup = finished.log.get(str(d), "backup")
        assert (backup.get("backup") is not None) == (errors == 0)


def test_restore_equals_the_backup(spark):
    cat = Catalog(spark, data_dir("sf0.001"))
    dest = new_folder(spark, "restore-test")
    tables = quality.history_tables(cat)
    copy_tables(spark, tables, f"{dest}/backups", "20250320")
    counts = {r.table_name: r.n_rows for r in quality.restore(spark, data_dir("sf0.001"), dest).collect()}
    restored = read_copy_set(spark, f"{dest}/restored", "20250320")
    backup = read_copy_set(spark, f"{dest}/backups", "20250320")
    assert set(counts) == {"raw", "staging", "dimension", "snapshot"}
    for name, df in restored.items():
        assert df.schema == backup[name].schema
        assert same(df, backup[name])
        assert counts[name] == df.count()


def test_a_second_backup_of_the_same_date_replaces_the_first(spark):
    dest = new_folder(spark, "backup-test")
    one = spark.range(3).withColumn("v", F.lit(1))
    two = spark.range(5).withColumn("v", F.lit(2))
    copy_tables(spark, {"t": one}, dest, "20250320")
    copy_tables(spark, {"t": two}, dest, "20250320")
    assert same(read_copy_set(spark, dest, "20250320")["t"], two)


def test_a_stopped_replay_resumes_to_the_same_tables(spark):
    from tidemark.plans.daily import replay_dimension, replay_snapshot

    cat = Catalog(spark, data_dir("sf0.001"))
    root = new_folder(spark, "replay-test")
    middle = cat.dates[len(cat.dates) // 2]
    replay_dimension(cat, root, until=middle)
    replay_snapshot(cat, root, until=middle)
    resumed_dim = replay_dimension(cat, root)
    resumed_snap = replay_snapshot(cat, root)
    assert same(resumed_dim, cat.dimension())
    assert same(resumed_snap, cat.snapshot())
