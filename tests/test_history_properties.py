"""Properties of the two histories on random small feeds.

A plain-Python statement of the rules (one product at a time, one date at a
time) is the brute-force reference; the one-pass rebuilds and the day-by-day
runs must both equal it, and the dimension must keep its invariants.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators import scd2, snapshot
from tidemark.operators.cleaning import STAGING_COLUMNS

STAGED_DDL = ("extract_date date, product_id bigint, uniq_id string, sku double, gtin13 double, title string, "
              "brand string, category string, description string, url string, price decimal(10,2), "
              "currency string, availability string, created_at timestamp_ntz, updated_at timestamp_ntz, "
              "loaded_at timestamp_ntz")
DATES = [dt.date(2025, 3, d) for d in range(1, 6)]
RUN_TS = {d: dt.datetime(d.year, d.month, d.day, 2) for d in DATES}
TIMES = [None] + [dt.datetime(2025, 2, 27) + dt.timedelta(days=i) for i in range(8)]

cell = st.fixed_dictionaries({
    "present": st.booleans(),
    "price": st.sampled_from([Decimal("10.00"), Decimal("11.00")]),
    "description": st.sampled_from([None, "a", "b"]),
    "created_at": st.sampled_from(TIMES),
    "updated_at": st.sampled_from(TIMES),
})
feeds = st.lists(st.lists(cell, min_size=len(DATES), max_size=len(DATES)), min_size=1, max_size=3)


def rows_of(feed, dates=DATES):
    out = []
    for pid, days in enumerate(feed, start=1):
        for d, c in zip(dates, days):
            if c["present"]:
                row = dict(extract_date=d, product_id=pid, uniq_id="u", sku=1.0, gtin13=2.0, title="t",
                           brand="b", category="b", description=c["description"], url="x", price=c["price"],
                           currency="USD", availability="in", created_at=c["created_at"],
                           updated_at=c["updated_at"], loaded_at=dt.datetime(d.year, d.month, d.day, 2))
                out.append(tuple(row[k] for k in STAGING_COLUMNS))
    return out


def reference_dimension(feed, null_safe=False):
    versions = []
    for pid, days in enumerate(feed, start=1):
        cur = None
        mine = []
        for i, c in enumerate(days):
            if not c["present"]:
                continue
            if i == 0:
                if c["created_at"] is not None:
                    cur = (c["price"], c["description"], c["created_at"])
                    mine.append([c["created_at"], None, c["price"], c["description"]])
                continue
            if cur is None:
                ok = c["updated_at"] is not None
            else:
                a, b = (c["price"], c["description"]), cur[:2]
                if null_safe:
                    changed = a != b
                else:
                    changed = any(x is not None and y is not None and x != y for x, y in zip(a, b))
                ok = changed and c["updated_at"] is not None and c["updated_at"] > cur[2]
            if ok:
                if mine:
                    mine[-1][1] = c["updated_at"]
                cur = (c["price"], c["description"], c["updated_at"])
                mine.append([c["updated_at"], None, c["price"], c["description"]])
        versions += [(pid, *v) for v in mine]
    return sorted(versions, key=repr)


def reference_snapshot(feed):
    versions = []
    for pid, days in enumerate(feed, start=1):
        open_v, last_to, mine = None, None, []
        for d, c in zip(DATES, days):
            present = c["present"] and c["updated_at"] is not None
            if present and open_v is None:
                start = c["updated_at"] if last_to is None else max(c["updated_at"], last_to)
                mine.append([start, None, c["price"]])
                open_v = c["updated_at"]
            elif present and c["updated_at"] > open_v:
                mine[-1][1] = c["updated_at"]
                last_to = c["updated_at"]
                mine.append([c["updated_at"], None, c["price"]])
                open_v = c["updated_at"]
            elif not present and open_v is not None:
                mine[-1][1] = RUN_TS[d]
                last_to = RUN_TS[d]
                open_v = None
        versions += [(pid, *v) for v in mine]
    return sorted(versions, key=repr)


def dim_rows(df):
    return sorted(((r.product_id, r.valid_from, r.valid_to, r.price, r.description) for r in df.collect()), key=repr)


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(feed=feeds, null_safe=st.booleans())
def test_dimension_rebuild_and_daily_runs_follow_the_rules(spark, feed, null_safe):
    rows = rows_of(feed)
    spec = scd2.HistorySpec(null_safe=null_safe)
    batches = spark.createDataFrame(rows, STAGED_DDL)
    want = reference_dimension(feed, null_safe)
    rebuilt = scd2.rebuild(batches, DATES[0], spec)
    assert dim_rows(rebuilt) == want
    target = None
    for d in DATES:
        day = spark.createDataFrame([r for r in rows if r[0] == d], STAGED_DDL)
        target = scd2.apply_batch(target, day, spec)
        target = spark.createDataFrame(target.collect(), target.schema)
    assert dim_rows(target) == want
    # reapplying the last batch changes nothing
    again = scd2.apply_batch(target, spark.createDataFrame([r for r in rows if r[0] == DATES[-1]], STAGED_DDL), spec)
    assert dim_rows(again) == want
    # one current row per product, intervals contiguous, keys unique
    by_product = {}
    for r in target.collect():
        by_product.setdefault(r.product_id, []).append(r)
    for versions in by_product.values():
        versions.sort(key=lambda r: r.valid_from)
        assert sum(r.is_current for r in versions) == 1 and versions[-1].is_current
        for a, b in zip(versions, versions[1:]):
            assert a.valid_to == b.valid_from
    keys = [r.surrogate_key for r in target.collect()]
    assert len(keys) == len(set(keys))


def test_dimension_rebuild_over_many_dates(spark):
    # more dates than one block of the fold holds, and products that fill blocks exactly
    rng = random.Random(5)
    dates = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(3 * scd2.FOLD_BLOCK + 5)]

    def cell(i, present):
        late = dt.datetime(2025, 1, 1) + dt.timedelta(days=i - rng.choice([0, 0, 0, 3]))
        return dict(present=present, price=Decimal(rng.choice(["10.00", "11.00"])), description=rng.choice([None, "a", "b"]),
                    created_at=late, updated_at=rng.choice([late, late, None]))

    feed = [[cell(i, i < days and rng.random() < share) for i in range(len(dates))]
            for days, share in [(len(dates), 0.8), (scd2.FOLD_BLOCK, 1), (scd2.FOLD_BLOCK + 1, 1), (len(dates), 1), (1, 1)]
            for _ in range(8)]
    batches = spark.createDataFrame(rows_of(feed, dates), STAGED_DDL)
    for null_safe in (False, True):
        rebuilt = scd2.rebuild(batches, dates[0], scd2.HistorySpec(null_safe=null_safe))
        assert dim_rows(rebuilt) == reference_dimension(feed, null_safe)


@SETTINGS
@given(feed=feeds)
def test_snapshot_rebuild_and_daily_runs_follow_the_rules(spark, feed):
    rows = rows_of(feed)
    runs = spark.createDataFrame(list(RUN_TS.items()), "extract_date date, run_ts timestamp_ntz")
    batches = snapshot.snapshot_batch(spark.createDataFrame(rows, STAGED_DDL))
    want = reference_snapshot(feed)
    got = sorted(((r.product_id, r.valid_from, r.valid_to, r.price)
                  for r in snapshot.rebuild(batches, runs).collect()), key=repr)
    assert got == want
    target = None
    for d in DATES:
        day = snapshot.snapshot_batch(spark.createDataFrame([r for r in rows if r[0] == d], STAGED_DDL))
        target = snapshot.apply_batch(target, day, RUN_TS[d])
        target = spark.createDataFrame(target.collect(), target.schema)
    daily = sorted(((r.product_id, r.valid_from, r.valid_to, r.price) for r in target.collect()), key=repr)
    assert daily == want
