"""As-of joins and running totals when one key holds most rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tidemark.operators import asof

START = dt.datetime(2025, 1, 1)


def test_a_hot_key_is_split_by_day_without_losing_rows(spark):
    rng = random.Random(1)
    facts = [(i, rng.choice((7, 7, 7, 7, 8, 9, None)), START + dt.timedelta(hours=rng.randrange(-48, 700))) for i in range(3000)]
    history = []
    for key in (7, 8):
        edges = sorted(rng.sample(range(600), 12))
        history += [(key, START + dt.timedelta(hours=a), START + dt.timedelta(hours=b), f"{key}:{a}")
                    for a, b in zip(edges, edges[2:] + [10 ** 4]) if edges.index(a) % 2 == 0]
        history[-1] = (*history[-1][:2], None, history[-1][3])
    lines = spark.createDataFrame(facts, "id int, product_id int, at timestamp_ntz").repartition(4)
    versions = spark.createDataFrame(history, "product_id int, valid_from timestamp_ntz, valid_to timestamp_ntz, name string")
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = asof.as_of_join(lines, versions, "product_id", "at", {"name": "name"})
        found = joined.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    want = {i: next((n for k, a, b, n in history if k == key and a <= at and (b is None or at < b)), None)
            for i, key, at in facts}
    assert len(found) == len(facts) and {r.id: r.name for r in found} == want
    hot = [r.task for r in found if r.product_id == 7]
    assert max(hot.count(t) for t in set(hot)) < len(hot) / 3


def test_totals_before_moments(spark):
    rng = random.Random(2)
    facts = [(rng.choice((1, 1, 2)), START + dt.timedelta(hours=rng.randrange(200)), rng.randint(-2, 5)) for _ in range(400)]
    moments = [(rng.choice((1, 2, 3)), START + dt.timedelta(hours=rng.randrange(-5, 230)), i) for i in range(60)]
    found = asof.total_before(spark.createDataFrame(facts, "k int, at timestamp_ntz, n int"),
                              spark.createDataFrame(moments, "k int, at timestamp_ntz, id int"), "k", "at", "n").collect()
    assert {r.id: r.total for r in found} == {i: sum(n for k, t, n in facts if k == key and t < at) for key, at, i in moments}
