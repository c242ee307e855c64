"""Mixing sources: targets, limits, whole blocks, and the words themselves."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np

from tidemark.llm import mixing
from tidemark.sources.tables import new_folder


def test_targets_stop_at_the_limit_and_share_the_excess():
    assert mixing.target_sizes([100, 100, 100], [1, 2, 3], 3) == [50, 100, 150]
    # the third may give 30; the 60 that are left go one to two
    assert mixing.target_sizes([50, 30, 10], [1, 2, 3], 3) == [20, 40, 30]
    assert mixing.target_sizes([0, 0], [1, 2], 3) == [0, 0] and mixing.target_sizes([], [], 3) == []


def test_permutations_reach_every_number_once():
    for size in (1, 2, 3, 5, 64, 1000):
        one, other = (mixing.permuted(np.arange(size), np.full(size, size), np.full(size, key)) for key in (-3, 8))
        assert sorted(one) == sorted(other) == list(range(size))
        assert size < 10 or one.tolist() != other.tolist()


def test_shards_are_even_and_sources_give_what_is_asked():
    counts = mixing.shard_counts([500, 0, 3, 1000], 7, 1)
    assert counts.sum(axis=0).tolist() == [500, 0, 3, 1000]
    assert max(counts.sum(axis=1)) - min(counts.sum(axis=1)) <= 1


def test_a_mix_takes_the_words_it_says(spark):
    rng = random.Random(2)
    rows = [(0, None, "b"), (1, "", None), (2, " \n", "c"), (3, "one", None), (3, "two words", "a"), (None, "no id", "a")]
    rows += [(i, " ".join(f"w{i}.{j}" for j in range(rng.choice((0, 1, 3, 40)))), rng.choice("aabc")) for i in range(4, 300)]
    rows += [(300, "\t".join(f"w300.{j}" for j in range(5000)), "a")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id bigint, text string, source string, size int")
    mix = mixing.mixed(docs, new_folder(spark, "test"), block_words=16, shards=5)
    found = mix.taken().collect()
    assert Counter((r.id, r.size) for r in found) == Counter((i, len((t or "").split())) for i, t, _ in rows)
    sizes, taken = Counter(), Counter()
    for r in found:
        assert r.taken <= 3 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    names = ["a", "b", "c", None]
    for name, target in zip(names, mixing.target_sizes([sizes[n] for n in names], [1, 2, 3, 1], 3)):
        assert abs(taken[name] - target) <= 1
        assert {(r.source_size, r.target) for r in found if r.source == name} == {(sizes[name], target)}

    again = mixing.mixed(docs.repartition(3), new_folder(spark, "test"), block_words=16, shards=5).taken()
    assert Counter(found) == Counter(again.collect())

    unique = docs.filter("doc_id > 3")
    mix = mixing.mixed(unique, new_folder(spark, "test"), block_words=16, shards=5)
    texts, wanted = mix.texts(unique).collect(), {r.id: r.taken for r in mix.taken().collect()}
    used, uses = defaultdict(int), Counter(w for r in texts for w in r.text.split(" "))
    for word, n in uses.items():
        used[int(word[1:].split(".")[0])] += n
        assert n <= 3
    assert all(used[i] == n for i, n in wanted.items())
    assert max(len(r.text.split(" ")) for r in texts) == 16


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert mixing.mixed(docs, new_folder(spark, "test")).taken().count() == 0
