"""Shards: exact sizes, gapless slots, copies together, fewer cut links."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

from tidemark.llm import sharding
from tidemark.sources.tables import new_folder, write_version


def test_sizes_are_even_and_copies_stay_together(spark):
    rng = random.Random(8)
    texts = [None, "", "", "é\n" * 100_000]
    while len(texts) < 1500:
        text = "\n".join("".join(rng.choices("abcdefgh ", k=20)) for _ in range(rng.randint(1, 6)))
        texts += [text] * rng.choice((1, 1, 1, 2, 5))
    texts += ["hot"] * 800
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, shard int")
    rows = sharding.sharded(docs, new_folder(spark, "test")).collect()
    assert {r.doc_id for r in rows} == set(range(len(texts))) and len(rows) == len(texts)
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(16)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard in sizes:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sizes[shard]))
    where = defaultdict(set)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        where[texts[r.doc_id] or ""].add(r.shard)
    hot = where.pop("hot")
    assert len(hot) <= 12
    assert sum(len(s) > 1 for s in where.values()) <= 15


def test_propagation_cuts_fewer_links(spark):
    members = [(g * 10 + i, g) for g in range(200) for i in range(5)]
    links = spark.createDataFrame(members, "vertex bigint, link bigint")
    vertices = links.selectExpr("vertex", "1L AS n")
    labels = {r.vertex: r.shard for r in sharding.propagated(vertices, links, 4, 265, new_folder(spark, "test")).collect()}
    groups = defaultdict(set)
    for vertex, group in members:
        groups[group].add(labels[vertex])
    assert sum(len(s) > 1 for s in groups.values()) < 30
    assert max(Counter(labels.values()).values()) <= 300


def test_few_and_no_rows(spark):
    docs = spark.createDataFrame([(7, "a"), (9, "a")], "doc_id bigint, text string")
    assert sorted(r.slot for r in sharding.sharded(docs, new_folder(spark, "test")).collect()) == [0, 0]
    assert sharding.sharded(docs.limit(0), new_folder(spark, "test")).count() == 0


def test_all_texts_are_counted_in_parallel(spark, monkeypatch):
    plans = []

    def write(df, base):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write_version(df, base)

    monkeypatch.setattr(sharding, "write_version", write)
    docs = spark.createDataFrame([(i, f"text {i // 2}") for i in range(40)], "doc_id bigint, text string")
    assert sharding.sharded(docs, new_folder(spark, "test")).count() == 40
    assert plans and not any("Repartition 1," in plan for plan in plans)


def test_blank_lines_link_nothing(spark):
    texts = ["one\n\ntwo", "three\n\n \nfour", "", " \n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    links = [set(r.links) for r in docs.orderBy("id").select(sharding.text_links(docs.text).alias("links")).collect()]
    assert [len(own) for own in links] == [2, 2, 0, 0] and not links[0] & links[1]
