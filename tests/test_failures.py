"""Faults that must stop a job, and exact discounts."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest

from tidemark.operators.reports import paid_below
from tidemark.plans.ingest import missing_dates
from tidemark.sources import tables


def test_a_discount_is_rounded_from_all_its_digits(spark):
    lines = spark.createDataFrame([(1, 7, 199.91, "k", "200.01"), (2, 7, 199.90, "k", "200.01")],
                                  "line_id int, product_id int, unit_price double, surrogate_key string, price string")
    lines = lines.selectExpr("*", "CAST(price AS decimal(10,2)) AS catalog_price")
    assert {r.line_id: r.discount_pct for r in paid_below(lines).collect()} == {1: 0.0, 2: 0.1}


def test_days_without_a_file_are_noticed():
    days = [dt.date(2025, 3, d) for d in (1, 2, 5)]
    assert missing_dates(days) == [dt.date(2025, 3, 3), dt.date(2025, 3, 4)]
    assert missing_dates([]) == missing_dates(days[:2]) == []


def test_a_cluster_needs_a_shared_work_folder():
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda *_: None),
                              sparkContext=SimpleNamespace(getCheckpointDir=lambda: None, master="spark://host:7077"))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        tables.work_root(session)


def test_a_copy_that_lost_rows_is_refused(spark, monkeypatch):
    folder = tables.new_folder(spark, "test")
    tables.copy_tables(spark, {"t": spark.range(10)}, folder, "day")
    assert tables.read_copy_set(spark, folder, "day")["t"].count() == 10
    short = spark.range(9)
    read = type(spark.read).parquet
    monkeypatch.setattr(type(spark.read), "parquet", lambda self, *paths: short if "/day/t/" in paths[0] else read(self, *paths))
    with pytest.raises(RuntimeError, match="9 rows"):
        tables.read_copy_set(spark, folder, "day")
