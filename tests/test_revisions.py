"""What each run knew, late extracts, rotated backups, and refused rows kept."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from tidemark.operators import cleaning
from tidemark.plans import history, revisions
from tidemark.plans.context import Catalog
from tidemark.plans.daily import dimension_runs
from tidemark.sources.tables import StepLog, new_folder, read_copy_set, write_version


def same(a, b) -> bool:
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def runs(spark):
    root = new_folder(spark, "runs-test")
    return root, dimension_runs(Catalog(spark, data_dir("odd")), root)


def test_reported_versions_give_every_run_its_table_back(spark, runs):
    root, states = runs
    known = revisions.reported_versions(spark, data_dir("odd"), root).cache()
    assert known.groupBy("surrogate_key", "known_from").count().filter("count > 1").isEmpty()
    for day, state in states[::5] + states[-1:]:
        at = known.filter((F.col("known_from") <= day) & (F.col("known_to").isNull() | (F.col("known_to") > day)))
        assert same(at.select(*revisions.REPORTED_COLUMNS), state.table())


def test_refused_rows_are_kept_with_their_reason(spark, runs):
    _, states = runs
    refused = {(str(day), r.product_id, r.reason) for day, s in states[1:] for r in s.refused().collect()}
    guarded = {(str(r.extract_date), r.product_id, r.reason) for r in history.guard_refusals(spark, data_dir("odd")).collect()}
    repeated = cleaning.repeated_keys(Catalog(spark, data_dir("odd")).staged()).filter("conflicting").collect()
    first = str(states[0][0])
    assert guarded and repeated
    assert refused == guarded | {(str(r.extract_date), r.product_id, "repeated_product") for r in repeated
                                 if str(r.extract_date) != first}


def test_closed_history_is_written_once(spark, runs):
    _, states = runs
    last = states[-1][1]
    closed = last.table().filter("NOT is_current").count()
    assert closed and sum(s.changed().filter("NOT is_current").count() for _, s in states) == closed


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_late_extracts_are_put_in_their_place(spark, folder):
    root = new_folder(spark, "late-test")
    changes = revisions.late_extracts_repair(spark, data_dir(folder), root=root)
    record = StepLog(spark, root).get("2025-03-08-2025-03-12", "repair")
    repaired = spark.read.parquet(record["path"])
    assert same(repaired, Catalog(spark, data_dir(folder)).dimension())
    assert {r.action for r in changes.select("action").distinct().collect()} >= {"insert", "update"}
    assert same(revisions.late_extracts_repair(spark, data_dir(folder), root=root), changes)
    assert StepLog(spark, root).get("2025-03-08-2025-03-12", "repair") == record


def test_backups_rotate(spark):
    root = new_folder(spark, "rotation-test")
    left = revisions.rotated_backups(spark, data_dir("sf0.001"), root=root).collect()
    names = [(dt.date(2025, 3, 20) - dt.timedelta(days=i)).strftime("%Y%m%d") for i in range(7)]
    assert sorted({r.backup_name for r in left}) == sorted(names) and len(left) == 28
    cat = Catalog(spark, data_dir("sf0.001"))
    backup = read_copy_set(spark, f"{root}/backups", "20250318")
    assert same(backup["dimension"], cat.dimension(until=dt.date(2025, 3, 18)))
    assert same(backup["snapshot"], cat.snapshot(until=dt.date(2025, 3, 18)))
    with pytest.raises(FileNotFoundError):
        read_copy_set(spark, f"{root}/backups", "20250313")


def test_versions_are_compressed_with_zstandard(spark, tmp_path):
    written = write_version(spark.range(100), str(tmp_path))
    codecs = {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in Path(written).glob("*.parquet")}
    assert codecs == {"ZSTD"}
