"""SimHash groups against fingerprints and links found by brute force."""

from __future__ import annotations

import random

import xxhash

from tidemark.llm import simhash
from tidemark.llm.graph import components
from tidemark.sources.tables import new_folder


def plain_fingerprint(text, shingle_words=4):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + shingle_words]) for i in range(max(1, len(words) - shingle_words + 1))]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(nodes, pairs):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", " \t\n", "One", "one", "two words", "É accent É accent", "a\x0bb c\x85d"]
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.randint(30, 400))
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 4)):
            copy = list(words)
            copy[rng.randrange(len(copy))] = "changed"
            texts.append("  ".join(copy))
    texts += ["x " * 70000, texts[10]]
    rows = list(enumerate(texts, 5))
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in rows],
                                 "doc_id bigint, text string, fp string, component_id int")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs, new_folder(spark, "test")).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    near = [(a, b) for a in prints for b in prints if a > b and (prints[a] ^ prints[b]).bit_count() <= 4]
    assert any(0 < (prints[a] ^ prints[b]).bit_count() for a, b in near)
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in got.items()} == roots(prints, near)


def test_links_find_every_pair_within_the_bound(spark):
    rng = random.Random(5)
    for bits in (0, 1, 2, 3, 4, 7):
        prints = {}
        for _ in range(40):
            base = rng.getrandbits(64)
            for flips in range(bits + 3):
                value = base
                for b in rng.sample(range(64), flips):
                    value ^= 1 << b
                prints[value] = len(prints)
        signed = [(i, v - (1 << 64) if v >> 63 else v) for v, i in prints.items()]
        got = simhash.links(spark.createDataFrame(signed, "id bigint, fp bigint"), bits).collect()
        want = {(i, j) for v, i in prints.items() for w, j in prints.items() if i > j and (v ^ w).bit_count() <= bits}
        assert {(r.a, r.b) for r in got} == want and len(got) == len(want)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert simhash.near_duplicates(docs, new_folder(spark, "test")).count() == 0


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    chain = rng.sample(range(1000), 300)
    pairs = list(zip(chain, chain[1:])) + [(2000, 2000 + i) for i in range(1, 200)] + [(5000, 5000), (2001, 2002)]
    edges = spark.createDataFrame(pairs, "a bigint, b bigint")
    got = {r.node: r.component for r in components(edges, new_folder(spark, "test")).collect()}
    nodes = {n for p in pairs for n in p}
    assert got == {n: r for n, r in roots(nodes, pairs).items() if n != r}
