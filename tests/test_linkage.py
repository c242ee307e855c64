"""Connected components over shared codes, against a union-find."""

from __future__ import annotations

import random

from tidemark.operators import linkage
from tidemark.sources.tables import new_folder


def union_find_groups(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_code = {}
    for key, gtin, uid in rows:
        find(key)
        for code in (("g", gtin), ("u", uid)):
            if code[1] is not None:
                by_code.setdefault(code, []).append(key)
    for keys in by_code.values():
        for k in keys[1:]:
            a, b = find(keys[0]), find(k)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for key in parent:
        groups.setdefault(find(key), set()).add(key)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_groups_equal_union_find_on_long_chains_and_hubs(spark):
    rnd = random.Random(3)
    # made up: a chain of 12 products linked alternately by gtin and uniq_id,
    # a hub code shared by 30 products, and random sparse links
    rows = []
    for i in range(12):
        rows.append((100 + i, float(1000 + i // 2 * 2), f"u{(i + 1) // 2}"))
    rows += [(200 + i, 5.0, None) for i in range(30)]
    rows += [(300 + i, float(rnd.randint(0, 40)) if rnd.random() < 0.5 else None,
              f"r{rnd.randint(0, 40)}" if rnd.random() < 0.5 else None) for i in range(60)]
    df = spark.createDataFrame(rows, "product_id bigint, gtin13 double, uniq_id string")
    got = {r.product_id: (r.group_id, r.group_size)
           for r in linkage.linked_groups(df, "product_id", ["gtin13", "uniq_id"],
                                          new_folder(spark, "linkage-test")).collect()}
    assert got == union_find_groups(rows)
