"""Scheduled days: a failure stops its day after the report, not the next day."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from tidemark.plans import schedule
from tidemark.plans.context import Catalog
from tidemark.plans.run import DailyJob
from tidemark.sources.tables import new_folder, read_copy_set

ONE, TWO, THREE = (dt.date(2025, 3, d) for d in (21, 22, 23))


class Lenient(Catalog):
    """The stored catalog with rules that only warn."""

    @property
    def quality_rules(self):
        return super().quality_rules.withColumn("severity", F.lit("warn"))


def states(outcomes: list[tuple]) -> dict:
    return {task: (state, errors) for _, task, state, errors in outcomes}


def test_a_failed_test_stops_its_day_only(spark):
    job = DailyJob(spark, Catalog(spark, data_dir("sf0.01")), new_folder(spark, "schedule-test"))
    job.seed()
    with pytest.raises(schedule.DayFailed, match="errors") as raised:
        schedule.run_scheduled_day(job, ONE)
    failing = job._table(ONE, "test").filter("status = 'fail'").count()
    assert failing > 0
    assert states(raised.value.outcomes) == {
        "extract": ("success", 0), "load": ("success", 0), "transform": ("success", 0), "test": ("failed", failing),
        "snapshot": ("upstream_failed", 0), "validate": ("upstream_failed", 0), "backup": ("upstream_failed", 0)}
    assert job.log.completed(str(ONE)) == ["load", "test", "transform"]

    job.catalog = Lenient(spark, data_dir("sf0.01"))
    with pytest.raises(schedule.DayFailed, match="quality gate") as raised:
        schedule.run_scheduled_day(job, TWO)
    errors = job._table(TWO, "validate").filter("status = 'error'").count()
    assert states(raised.value.outcomes)["snapshot"] == ("success", 0)
    assert states(raised.value.outcomes)["validate"] == ("failed", errors)
    assert states(raised.value.outcomes)["backup"] == ("upstream_failed", 0)
    with pytest.raises(schedule.DayFailed, match="no extract file") as raised:
        schedule.run_scheduled_day(job, THREE)
    assert states(raised.value.outcomes)["extract"] == ("failed", 1)
    assert job.log.completed(str(THREE)) == []


def test_a_clean_day_ends_with_a_backup(spark):
    job = DailyJob(spark, Catalog(spark, data_dir("sf0.001")), new_folder(spark, "schedule-test"))
    job.seed()
    assert set(states(schedule.run_scheduled_day(job, ONE)).values()) == {("success", 0)}
    backup = read_copy_set(spark, f"{job.root}/backups", "20250321")
    assert backup["dimension"].count() == job.dimension(ONE).table().count()
