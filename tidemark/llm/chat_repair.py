"""Repairing the turn structure of conversations by the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn. Logs lose, repeat, empty and mislabel turns. Each turn is
kept, given another role or deleted, and empty turns are inserted, so that the
total cost is least.

The costs still to come, one for each state a conversation may be in, change
from turn to turn by a few numbers only. Less their minimum, few such vectors
exist; so the change made by any block of ``BLOCK`` turns is looked up in a table
made once. Conversations are read from their last block to the first. Then each
block is expanded into its turns, and edits are chosen from the first turn on: of
several cheapest ways, the one whose initials come first in ASCII order.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

# Repairs run in Python tasks; they are shipped with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK = 4  # turns looked up at once
SPACES = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

# States: nothing written yet, or the role written last.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
AT_END = (0, 2 * INSERT, INSERT, 0)  # what completing the last pair costs
NAMES = {USER: "user", ASSISTANT: "assistant"}

# Turns as symbols: the role by its initial, 4 more if the text is cut off, or one that must go.
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
UNKNOWN_ROLE, CUT_OFF, MUST_GO = 0, 4, 8
SYMBOLS = 9


def edits(symbol: int, state: int, after: Sequence[int], before: Sequence[int]) -> Iterator[tuple[int, str, int]]:
    """``cost, initial, next state`` of the edits possible at a turn, by initial.
    ``after`` are the costs to come once the turn is done, ``before`` those while
    it is not: an insertion leaves it to be done."""
    then = FOLLOWS[state]
    yield DELETE + after[state], "D", state
    yield INSERT + before[then], "I", then
    if symbol != MUST_GO:
        role, late = symbol % CUT_OFF, TRUNCATED * (symbol // CUT_OFF)
        if role == then or (role == SYSTEM and state == EMPTY):
            yield late + after[role], "K", role
        yield late + REROLE + after[then], "R", then


class Tables:
    """The cost vectors that can occur, numbered from the one at the end, and how
    turns and blocks of turns change them.

    ``turn[v][symbol]`` and ``block[v, symbols]`` are the vector before and the
    cost added to all its entries; ``choice[v][symbol][state]`` is the edit to
    make and the state after it, where ``v`` is the vector after the turn.
    """

    def __init__(self):
        numbers = {AT_END: 0}
        self.vectors, self.turn, self.choice = [AT_END], [], []
        for after in self.vectors:  # grows while new vectors are found
            self.turn.append([])
            self.choice.append([])
            for symbol in range(SYMBOLS):
                before = [10 ** 6] * 4
                for _ in range(3):  # an insertion may need another one after it
                    before = [min(edits(symbol, s, after, before))[0] for s in range(4)]
                self.choice[-1].append([next((edit, then) for cost, edit, then in edits(symbol, s, after, before)
                                             if cost == before[s]) for s in range(4)])
                least = min(before)
                vector = tuple(cost - least for cost in before)
                if vector not in numbers:
                    numbers[vector] = len(self.vectors)
                    self.vectors.append(vector)
                self.turn[-1].append((numbers[vector], least))
        change, added = np.array(self.turn).transpose(2, 0, 1)
        vector, cost = np.arange(len(change))[:, None], np.zeros((len(change), 1), int)
        for _ in range(BLOCK):  # one more turn in front, as the highest digit
            vector, cost = (np.concatenate([change[vector, s] for s in range(SYMBOLS)], axis=1),
                            np.concatenate([cost + added[vector, s] for s in range(SYMBOLS)], axis=1))
        self.block = vector.tolist(), cost.tolist()

    def cheapest(self, symbols: Sequence[int]) -> tuple[int, str]:
        """The least cost of repairing turns, and the initials of the edits."""
        first = len(symbols) % BLOCK  # turns before the first whole block
        vector = cost = 0
        ends = []
        for start in range(len(symbols) - BLOCK, first - 1, -BLOCK):
            number = 0
            for symbol in symbols[start:start + BLOCK]:
                number = number * SYMBOLS + symbol
            ends.append(vector)
            cost += self.block[1][vector][number]
            vector = self.block[0][vector][number]
        ends.append(vector)
        for symbol in reversed(symbols[:first]):
            vector, added = self.turn[vector][symbol]
            cost += added
        cost += self.vectors[vector][EMPTY]

        made, state, start = [], EMPTY, 0
        for end in range(first, len(symbols) + 1, BLOCK):
            after = [ends.pop()]
            for symbol in reversed(symbols[start + 1:end]):
                after.append(self.turn[after[-1]][symbol][0])
            for symbol in symbols[start:end]:
                vector, edit = after.pop(), "I"
                while edit == "I":
                    edit, state = self.choice[vector][symbol][state]
                    made.append(edit)
            start = end
        made.append("I" * (AT_END[state] // INSERT))
        return cost, "".join(made)


def repair(turns: list[dict], tables: Tables) -> dict:
    """Faults, cheapest edits and repaired turns of one conversation, given as
    its turns in order."""
    seen, symbols, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    initials = [(t["role"] or "")[:1] for t in turns]
    for turn, initial in zip(turns, initials):
        said, key = (turn["text"] or "").rstrip(SPACES), (turn["role"], turn["text"])
        fault = "blank" if not said else "duplicate" if key in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add(key)
        if fault:
            faults[fault] += 1
        symbols.append(MUST_GO if fault in ("blank", "duplicate") else
                       INITIALS.get(initial, UNKNOWN_ROLE) + CUT_OFF * (fault == "truncated"))
    cost, audit = tables.cheapest(symbols)

    repaired, state, left = [], EMPTY, iter(turns)
    for edit in audit:
        turn = {"role": None, "text": ""} if edit == "I" else next(left)
        if edit != "D":
            state = INITIALS[turn["role"][0]] if edit == "K" else FOLLOWS[state]
            repaired.append({"role": turn["role"] if edit == "K" else NAMES[state], "text": turn["text"]})
    numbers = {t["turn"] for t in turns if t["turn"] is not None}
    return faults | {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                     "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
                     "cost": cost, "audit": audit, "turns": repaired}


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``turns (conv_id, turn, role, text)``.

    ``gaps`` counts turn numbers missing between the first and the last. Each
    turn counts for its first fault: ``blank``, ``duplicate`` (role and text of an
    earlier turn) or ``truncated`` (does not end in ``.``, ``!`` or ``?``).
    ``illegal`` counts neighbouring roles that may not follow each other.
    ``audit`` has the initials of the edits (Keep, Rerole, Delete, Insert), ``cost``
    their cost, and ``turns`` the repaired turns with ``role`` and ``text``.

    Turns go by number (NULL first), role and text. A NULL text is blank and a
    NULL role unknown; other columns are ignored. No turns give no rows. A
    conversation is one row here, so a task must be able to hold its turns.
    """
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("said"))
    said = StructType([StructField("role", StringType()), StructField("text", StringType())])
    schema = StructType([whole.schema["conv_id"]] + [StructField(c, LongType()) for c in COUNTS] +
                        [StructField("audit", StringType()), StructField("turns", ArrayType(said))])

    def repair_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = Tables()
        for batch in batches:
            found = [repair(said.as_py(), tables) for said in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)] + [pa.array([f[c] for f in found], pa.int64()) for c in COUNTS] +
                [pa.array([f["audit"] for f in found], pa.string()),
                 pa.array([f["turns"] for f in found], pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})))],
                names=schema.names)

    return whole.mapInArrow(repair_all, schema)
