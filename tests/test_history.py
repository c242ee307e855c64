"""History rules on hand-made batches: one product, one change per case."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import cleaning, scd2, snapshot
from tidemark.operators.cleaning import STAGING_COLUMNS
from tidemark.plans.daily import Dimension, write_snapshot
from tidemark.sources.tables import new_folder

STAGED_DDL = ("extract_date date, product_id bigint, uniq_id string, sku double, gtin13 double, title string, "
              "brand string, category string, description string, url string, price decimal(10,2), "
              "currency string, availability string, created_at timestamp_ntz, updated_at timestamp_ntz, "
              "loaded_at timestamp_ntz")
D = dt.datetime


def staged(day: int, product_id: int = 1, **changes):
    row = dict(extract_date=dt.date(2024, 1, day), product_id=product_id, uniq_id="u", sku=1.0, gtin13=2.0,
               title="Lamp", brand="Acme", category="Acme", description="a", url="x", price=Decimal("10.00"),
               currency="USD", availability="InStock", created_at=D(2024, 1, 1), updated_at=D(2024, 1, 1),
               loaded_at=D(2024, 1, day, 2))
    row.update(changes)
    return tuple(row[c] for c in STAGING_COLUMNS)


def frame(spark, rows):
    return spark.createDataFrame(rows, STAGED_DDL)


def versions(df):
    return sorted((r.valid_from, r.valid_to, r.is_current, r.price, r.description) for r in df.collect())


def run_days(spark, days, null_safe=False):
    """Day-by-day runs and the one-pass rebuild; both must agree."""
    spec = scd2.HistorySpec(null_safe=null_safe)
    target = None
    for rows in days:
        target = scd2.apply_batch(target, frame(spark, rows), spec)
        target = spark.createDataFrame(target.collect(), target.schema)
    all_rows = [r for rows in days for r in rows]
    rebuilt = scd2.rebuild(frame(spark, all_rows), dt.date(2024, 1, 1), spec)
    assert versions(rebuilt) == versions(target)
    return versions(target)


def test_identical_row_changes_nothing(spark):
    assert run_days(spark, [[staged(1)], [staged(2, updated_at=D(2024, 2, 1))]]) == [
        (D(2024, 1, 1), None, True, Decimal("10.00"), "a")]


def test_price_change_closes_and_opens(spark):
    out = run_days(spark, [[staged(1)], [staged(2, price=Decimal("11"), updated_at=D(2024, 2, 1))],
                           [staged(3, price=Decimal("11"), updated_at=D(2024, 2, 1))],
                           [staged(4, price=Decimal("10"), updated_at=D(2024, 3, 1))]])
    assert out == [(D(2024, 1, 1), D(2024, 2, 1), False, Decimal("10.00"), "a"),
                   (D(2024, 2, 1), D(2024, 3, 1), False, Decimal("11.00"), "a"),
                   (D(2024, 3, 1), None, True, Decimal("10.00"), "a")]


def test_null_transition_is_a_change_only_when_null_safe(spark):
    days = [[staged(1)], [staged(2, description=None, updated_at=D(2024, 2, 1))]]
    assert len(run_days(spark, days)) == 1
    assert len(run_days(spark, days, null_safe=True)) == 2


def test_null_with_another_change_opens_with_null(spark):
    out = run_days(spark, [[staged(1)], [staged(2, description=None, price=Decimal("11"),
                                                updated_at=D(2024, 2, 1))]])
    assert out[-1] == (D(2024, 2, 1), None, True, Decimal("11.00"), None)


@pytest.mark.parametrize("updated", [D(2024, 1, 1), D(2023, 12, 1), None])
def test_timestamp_guard_refuses_non_advancing_changes(spark, updated):
    out = run_days(spark, [[staged(1)], [staged(2, price=Decimal("11"), updated_at=updated)]])
    assert out == [(D(2024, 1, 1), None, True, Decimal("10.00"), "a")]


def test_absent_product_stays_current_and_new_product_starts_at_updated_at(spark):
    out = run_days(spark, [[staged(1)], [staged(2, product_id=2, updated_at=D(2024, 1, 5))]])
    assert (D(2024, 1, 1), None, True, Decimal("10.00"), "a") in out
    assert (D(2024, 1, 5), None, True, Decimal("10.00"), "a") in out


def test_changeset_rows_merge_by_surrogate_key(spark):
    first = scd2.initial_load(frame(spark, [staged(1)]))
    batch = frame(spark, [staged(2, price=Decimal("11"), updated_at=D(2024, 2, 1))])
    changes = scd2.changeset(scd2.classify_changes(batch, scd2.current_rows(first)))
    merged = scd2.upsert(first, changes, "surrogate_key")
    assert versions(merged) == versions(scd2.apply_batch(first, batch))
    keys = [r.surrogate_key for r in merged.collect()]
    assert len(set(keys)) == 2


def test_new_column_is_added_null_for_old_rows(spark):
    first = scd2.initial_load(frame(spark, [staged(1), staged(1, product_id=2)]))
    batch = frame(spark, [staged(2, price=Decimal("11"), updated_at=D(2024, 2, 1))])
    changes = scd2.changeset(scd2.classify_changes(batch, scd2.current_rows(first)))
    merged = scd2.upsert(first, changes.withColumn("scrape_source", F.lit("feed")), "surrogate_key")
    assert merged.columns == list(scd2.DIMENSION_COLUMNS) + ["scrape_source"]
    assert merged.schema["scrape_source"].dataType == T.StringType()
    rows = {(r.product_id, r.is_current): r.scrape_source for r in merged.collect()}
    assert rows == {(1, False): "feed", (1, True): "feed", (2, True): None}


def test_surrogate_key_text(spark):
    row = spark.range(1).select(scd2.surrogate_key(F.lit(42), F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
                                .alias("k")).first()
    assert row.k == "05c3c1dd9a97e77da91e928c2c27b430"


def snap_versions(df):
    return sorted(((r.valid_from, r.valid_to, r.price) for r in df.collect()), key=str)


@pytest.mark.parametrize("first", [D(2024, 1, 1), D(2024, 1, 2, 2)], ids=["before", "at the closing run"])
def test_snapshot_closes_missing_products_and_reopens_them(spark, first):
    runs = [(dt.date(2024, 1, d), D(2024, 1, d, 2)) for d in (1, 2, 3)]
    days = [[staged(1, updated_at=first)], [], [staged(3, updated_at=D(2023, 12, 1))]]
    target = None
    for (day, run_ts), rows in zip(runs, days):
        batch = snapshot.snapshot_batch(frame(spark, rows))
        target = snapshot.apply_batch(target, batch, run_ts)
        target = spark.createDataFrame(target.collect(), target.schema)
    expected = [(first, D(2024, 1, 2, 2), Decimal("10.00")), (D(2024, 1, 2, 2), None, Decimal("10.00"))]
    assert sorted(snap_versions(target), key=str) == sorted(expected, key=str)
    all_rows = [r for rows in days for r in rows]
    rebuilt = snapshot.rebuild(snapshot.snapshot_batch(frame(spark, all_rows)),
                               spark.createDataFrame(runs, "extract_date date, run_ts timestamp_ntz"))
    assert sorted(snap_versions(rebuilt), key=str) == sorted(expected, key=str)


def test_snapshot_misses_edits_without_a_later_updated_at(spark):
    runs = spark.createDataFrame([(dt.date(2024, 1, d), D(2024, 1, d, 2)) for d in (1, 2)],
                                 "extract_date date, run_ts timestamp_ntz")
    rows = [staged(1), staged(2, price=Decimal("12"))]
    out = snapshot.rebuild(frame(spark, rows), runs)
    assert snap_versions(out) == [(D(2024, 1, 1), None, Decimal("10.00"))]


def test_daily_runs_merge_only_products_that_change(spark, monkeypatch):
    def keys(df):
        return sorted(r.product_id for r in df.select("product_id").collect())

    seen, merge, apply = [], scd2.merge_batch, snapshot.apply_batch
    monkeypatch.setattr(scd2, "merge_batch", lambda old, new: seen.append((keys(old), keys(new))) or merge(old, new))
    monkeypatch.setattr(snapshot, "apply_batch", lambda old, new, ts: seen.append(
        None if old is None else (keys(old), keys(new))) or apply(old, new, ts))
    later = {"updated_at": D(2024, 1, 2), "price": Decimal("11")}
    days = [frame(spark, rows).withColumn("repeated", F.lit(False)) for rows in (
        [staged(1, product_id=p) for p in (1, 2, 3)],
        [staged(2, product_id=1), staged(2, product_id=2, **later), staged(2, product_id=4, **later)])]
    root = new_folder(spark, "merge-test")
    runs, path = (), None
    for day, batch in enumerate(days, 1):
        runs = (*runs, Dimension(spark, runs).after(batch, root))
        path = write_snapshot(spark.read.parquet(path) if path else None, batch, D(2024, 1, day, 2), root)
    # 1 is the same on both days, 3 is absent on the second: only the snapshot closes it
    assert seen == [None, ([2], [2, 4]), ([2, 3], [2, 4])]
    table = Dimension(spark, runs).table()
    assert keys(table) == [1, 2, 2, 3, 4] and keys(table.filter("is_current")) == [1, 2, 3, 4]
    left = spark.read.parquet(path)
    assert keys(left) == [1, 2, 2, 3, 4] and keys(left.filter("valid_to IS NULL")) == [1, 2, 4]


def test_only_rows_of_repeated_products_are_compared(spark):
    rows = frame(spark, [staged(1, product_id=1), staged(1, product_id=2), staged(1, product_id=2),
                         staged(1, product_id=3), staged(1, product_id=3, price=Decimal("11")), staged(2, product_id=3)])
    several = cleaning.several_rows(rows)
    assert sorted((r.extract_date.day, r.product_id) for r in several.collect()) == [(1, 2), (1, 3)]
    marked = sorted((r.extract_date.day, r.product_id, r.repeated) for r in cleaning.marked_batch(rows, several).collect())
    assert marked == [(1, 1, False), (1, 2, False), (1, 3, True), (1, 3, True), (2, 3, False)]
