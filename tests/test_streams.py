"""The stream queries, stopped mid-feed and resumed, end with the rows their
reference SQL states; the file stream loads what the daily ingest loads."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, duck
from tidemark.plans import ingest
from tidemark.plans import streams as q
from tidemark.sources.tables import new_folder
from tidemark.streaming import jobs
from tidemark.streaming.price_events import EVENT_SCHEMA

PAIRS = {
    "dedup": (q.price_event_dedup, q.PRICE_EVENT_DEDUP_SQL),
    "latest": (q.price_event_stream_latest, q.PRICE_EVENT_LATEST_SQL),
    "history": (q.price_event_stream_history, q.PRICE_EVENT_HISTORY_SQL),
    "hourly": (q.price_event_hourly_counts, q.PRICE_EVENT_HOURLY_SQL),
    "late": (q.late_price_events, q.LATE_PRICE_EVENTS_SQL),
    "drift": (q.stream_catalog_price_drift, q.STREAM_PRICE_DRIFT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_stream_matches_reference_sql(spark, name, folder):
    job, statement = PAIRS[name]
    path = data_dir(folder)
    assert_same_rows(job(spark, path), duck(path), statement)


def test_file_stream_loads_each_file_once(spark):
    path = data_dir("sf0.01")
    streamed = q.extract_file_stream_ingest(spark, path).drop("loaded_at")
    daily = ingest.daily_ingest(spark, path).drop("loaded_at")
    assert streamed.exceptAll(daily).count() == 0
    assert daily.exceptAll(streamed).count() == 0
    assert streamed.filter(F.col("extract_date").isNull()).count() == 0


def test_late_event_takes_its_place_and_revives_nothing(spark):
    def at(hour, minute=0):
        return datetime(2025, 3, 1, hour, minute)

    def event(event_id, product, happened, arrived, op="upsert", price=1.0):
        return event_id, product, happened, arrived, op, price, " usd", "InStock", "made up"

    root = new_folder(spark, "late-event")

    def land(*events):
        spark.createDataFrame(events, EVENT_SCHEMA).write.mode("append").parquet(f"{root}/landing")
        jobs.run_price_events(spark, f"{root}/landing", root)

    land(event(1, 1, at(10), at(10)), event(2, 1, at(12), at(12), "delete", None), event(3, 2, at(15), at(15)))
    final = spark.read.parquet(f"{root}/hours").collect()
    assert sorted(r.window_start for r in final) == [at(10), at(12)]

    # five hours late, with one event delivered again
    land(event(4, 1, at(11), at(16), price=2.0), event(3, 2, at(15), at(15)), event(5, 2, at(15, 30), at(16)))
    assert [(r.product_id, r.event_id) for r in jobs.latest_table(spark, root).collect()] == [(2, 5)]
    versions = jobs.history_table(spark, root).orderBy("event_id").collect()
    assert [(r.event_id, r.valid_from, r.valid_to) for r in versions] == [
        (1, at(10), at(11)), (3, at(15), None), (4, at(11), at(12))]
    assert [r.event_id for r in jobs.late_table(spark, root).collect()] == [4]
    hours = {r.window_start: r.events for r in jobs.hourly_table(spark, root).collect()}
    assert hours == {at(10): 1, at(12): 1, at(15): 2}
    assert spark.read.parquet(f"{root}/hours").count() == len(final)
