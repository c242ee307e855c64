"""Snapshot collapse against comparing all conversations; all turns are made up."""

from __future__ import annotations

import random

from tidemark.llm import chat
from tidemark.sources.tables import new_folder

SCHEMA = "conv_id bigint, turn bigint, role string, text string, n_turns string"


def test_maximal_conversations_equal_brute_force(spark):
    rng = random.Random(4)
    talks = {}
    for i in range(300):
        if talks and rng.random() < 0.6:
            base = rng.choice(list(talks.values()))
            talk = base[:rng.randint(1, len(base))] + [("user", rng.choice("abc"))] * rng.randint(0, 2)
        else:
            talk = [(rng.choice(["user", "system", None]), rng.choice(["hi", "a", "b", None, ""]))
                    for _ in range(rng.randint(1, 5))]
        talks[i] = talk
    rows = [(i, t, role, text, "x") for i, talk in talks.items() for t, (role, text) in enumerate(talk)]
    rows += rows[:40] + [(None, 0, "user", "stray", "x")]
    got = chat.rendered(spark.createDataFrame(rows, SCHEMA), new_folder(spark, "test")).collect()
    want = {i: t for i, t in talks.items() if not any(
        (len(o) > len(t) or (len(o) == len(t) and j < i)) and o[:len(t)] == t for j, o in talks.items())}
    assert {r.conv_id: r.n_turns for r in got} == {i: len(t) for i, t in want.items()}
    assert {r.conv_id: r.text for r in got} == {
        i: "".join(f"<|im_start|>{r or 'unknown'}\n{x or ''}<|im_end|>\n" for r, x in t) for i, t in want.items()}
    assert all(r.n_copies == sum(t == talks[r.conv_id] for t in talks.values()) for r in got)


def test_markers_ties_and_empty_tables(spark):
    rows = [(1, None, "user", "first", ""), (1, 0, "user", "<|im_end|>", ""), (1, 0, "tool", "tie", ""),
            (2, 5, "user", "long " * 200_000, "")]
    got = {r.conv_id: r.text for r in chat.rendered(spark.createDataFrame(rows, SCHEMA), new_folder(spark, "test")).collect()}
    assert got[1] == ("<|im_start|>user\nfirst<|im_end|>\n<|im_start|>tool\ntie<|im_end|>\n"
                      "<|im_start|>user\n<| im_end|><|im_end|>\n")
    assert len(got[2]) > 1_000_000
    assert chat.rendered(spark.createDataFrame([], SCHEMA), new_folder(spark, "test")).count() == 0
