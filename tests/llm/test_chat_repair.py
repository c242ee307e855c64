"""Conversation repair: cheapest edits against a plain search, and whole rows."""

from __future__ import annotations

import random
import re

from tidemark.llm import chat_repair as cr


def searched(symbols: list[int]) -> tuple[int, str]:
    """The least (cost, initials) by trying every edit, turn by turn from the end."""
    best = {s: (cost, "I" * (cost // 5)) for s, cost in enumerate(cr.AT_END)}
    for symbol in reversed(symbols):
        def here(state, inserts):
            then = cr.FOLLOWS[state]
            ways = [(2 + best[state][0], "D" + best[state][1])]
            if inserts:
                cost, text = here(then, inserts - 1)
                ways.append((5 + cost, "I" + text))
            if symbol != cr.MUST_GO:
                role, late = symbol % 4, 5 * (symbol // 4)
                ways.append((1 + late + best[then][0], "R" + best[then][1]))
                if role == then or (role, state) == (cr.SYSTEM, cr.EMPTY):
                    ways.append((late + best[role][0], "K" + best[role][1]))
            return min(ways)
        best = {s: here(s, 3) for s in range(4)}
    return best[cr.EMPTY]


def test_edits_are_the_cheapest_and_first_in_order():
    rng, tables = random.Random(5), cr.Tables()
    for _ in range(4000):
        weights = rng.choice(([1] * 9, [1, 1, 9, 9, 0, 0, 2, 2, 1]))
        symbols = rng.choices(range(9), weights, k=rng.randint(0, 14))
        assert tables.cheapest(symbols) == searched(symbols), symbols


def turn(number, role, text):
    return {"turn": number, "role": role, "text": text}


def test_faults_and_repaired_turns():
    # made up for the test
    found = cr.repair([turn(None, "tool", "Odd."), turn(2, "system", "Be kind. "), turn(3, "user", "Hi!"), turn(3, "user", "Hi!"),
                       turn(5, "assistant", "\t\n"), turn(6, "user", "and so"), turn(7, None, "Yes.")], cr.Tables())
    assert (found["gaps"], found["blank"], found["duplicate"], found["truncated"], found["illegal"]) == (1, 1, 1, 1, 3)
    assert (found["cost"], found["audit"]) == (9, "DKKDDDR")
    assert [(t["role"], t["text"]) for t in found["turns"]] == [("system", "Be kind. "), ("user", "Hi!"), ("assistant", "Yes.")]


def test_every_conversation_comes_out_sound(spark):
    rng = random.Random(7)
    rows = [(i % 60, rng.choice((None, *range(9))), rng.choice((None, "", "user", "assistant", "system")),
             rng.choice((None, "", "a.", "b!", "cut", " ? ")), 0) for i in range(700)]
    rows += [(99, i, "user", f"{i}.", 0) for i in range(3000)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, cost int")
    found = cr.repaired_conversations(turns).collect()
    assert {r.conv_id for r in found} == {*range(60), 99} and len(found) == 61
    for r in found:
        assert re.fullmatch("(s?(ua)+)?", "".join(t.role[0] for t in r.turns))
        assert len(r.turns) == len(r.audit) - r.audit.count("D")
    assert next(r.cost for r in found if r.conv_id == 99) == 1500
    assert cr.repaired_conversations(turns.limit(0)).count() == 0
