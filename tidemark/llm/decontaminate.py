"""Finding benchmark items inside documents, with a few edits allowed.

An item occurs in a document when some stretch of the document's text is within
``error_rate`` of the item's length in edits (insertions, deletions and
substitutions of characters, letter case and white space aside). An item
allowed k edits is cut into k + 1 pieces: k edits cannot touch them all, so at
least one piece stands unchanged in every occurrence. One pass of an
Aho-Corasick automaton over the document finds all pieces of all items, and
Myers' bit-parallel algorithm measures the distance around each hit.

The items are the query set: they go to the tasks in blocks of a bounded size,
one pass over the documents per block, so neither the number of items nor that
of documents is limited. Documents are never shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

# The matcher runs in Python tasks; it is shipped with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_CHARS = 4_000_000
HITS = "array<struct<item_id:bigint,distance:int,start:bigint,stop:bigint>>"


def normalize(text: str | None) -> str:
    """Lower case, every run of white space one space, none at the ends."""
    return " ".join(text.lower().split()) if text else ""


def closest(pattern_masks: dict[str, int], length: int, text: str, budget: int) -> tuple[int, int] | None:
    """Least edit distance of a pattern to any stretch of ``text`` and where the
    first such stretch ends, or None above ``budget``.

    Myers' algorithm: a column of the distance table is held as two bit vectors
    of its vertical differences (+1 and -1) and advanced by whole words.
    """
    full, last = (1 << length) - 1, 1 << (length - 1)
    plus, minus, score = full, 0, length
    best = None
    for at, char in enumerate(text):
        match = pattern_masks.get(char, 0)
        vertical = match | minus
        horizontal = (((match & plus) + plus) ^ plus) | match
        up = minus | ~(horizontal | plus) & full
        down = plus & horizontal
        if up & last:
            score += 1
        elif down & last:
            score -= 1
        up = up << 1 & full  # a match may start anywhere, so the top row stays 0
        down = down << 1 & full
        plus = down | ~(vertical | up) & full
        minus = up & vertical
        if score <= budget and (best is None or score < best[0]):
            best = score, at + 1
    return best


class Matcher:
    """All items of one block, ready to search texts."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items, self.automaton = [], ahocorasick.Automaton()
        places: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            budget = int(len(text) * error_rate)
            masks: dict[str, int] = {}
            for i, char in enumerate(text):
                masks[char] = masks.get(char, 0) | 1 << i
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for start, stop in zip(cuts, cuts[1:]):
                places.setdefault(text[start:stop], []).append((len(self.items), stop))
            self.items.append((item_id, len(text), budget, masks))
        for piece, where in places.items():
            self.automaton.add_word(piece, where)
        if places:
            self.automaton.make_automaton()

    def search(self, text: str) -> list[tuple[int, int, int, int]]:
        """``(item_id, distance, start, stop)`` of the closest occurrence of
        every item that occurs; positions count normalized characters, and the
        start is exact up to the distance."""
        if not self.items or not text:
            return []
        windows: dict[int, set[int]] = {}
        for end, where in self.automaton.iter(text):
            for number, offset in where:
                windows.setdefault(number, set()).add(end + 1 - offset)
        found = []
        for number, begins in windows.items():
            item_id, length, budget, masks = self.items[number]
            best, reach = None, -1
            for begin in sorted(begins):
                if begin <= reach:  # the window before covers this alignment too
                    continue
                low, reach = max(0, begin - budget), begin + budget
                near = closest(masks, length, text[low:reach + length + 2 * budget], budget)
                if near and (best is None or near[0] < best[1]):
                    stop = low + near[1]
                    best = item_id, near[0], max(0, stop - length), stop
            if best:
                found.append(best)
        return sorted(found)


def hits_column(text: Column, items: list[tuple[int, str]], error_rate: float) -> Column:
    """The items of one block found in a text column, as an array of structs."""
    @F.pandas_udf(HITS)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher(items, error_rate)
        for texts in batches:
            yield pd.Series([[dict(zip(("item_id", "distance", "start", "stop"), hit))
                              for hit in matcher.search(normalize(t))] for t in texts], dtype=object)

    return find(text)


def item_blocks(items: DataFrame, min_chars: int, id_col: str, text_col: str) -> Iterator[list[tuple[int, str]]]:
    """The items' normalized texts in blocks of at most about BLOCK_CHARS."""
    block, size = [], 0
    for row in items.select(id_col, text_col).toLocalIterator():
        text = normalize(row[1])
        if row[0] is None or len(text) < min_chars:
            continue
        if block and size + len(text) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((row[0], text))
        size += len(text)
    yield block


def occurrences(docs: DataFrame, items: DataFrame, error_rate: float = 0.05, min_chars: int = 30,
                id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                item_text_col: str = "text") -> DataFrame:
    """``<id_col>, item_id, distance, start, stop``: every document with every
    item that occurs in it, by its closest occurrence.

    ``start`` and ``stop`` count characters of the normalized text. Items with
    a NULL id or fewer than ``min_chars`` normalized characters are not looked
    for: they would stand in clean text by chance. NULL and empty texts hold
    nothing. An item id given twice is looked for by each of its texts and
    reported by the closest. Other columns are ignored; empty tables give an
    empty result.
    """
    passes = [docs.select(F.col(id_col), F.explode(hits_column(F.col(text_col), block, error_rate)).alias("hit"))
              for block in item_blocks(items, min_chars, item_id_col, item_text_col)]
    found = reduce(DataFrame.unionAll, passes).select(id_col, "hit.*")
    return (found.groupBy(id_col, "item_id")
                 .agg(F.min(F.struct("distance", "start", "stop")).alias("closest"))
                 .select(id_col, "item_id", "closest.*"))


def without_items(docs: DataFrame, items: DataFrame, error_rate: float = 0.05, min_chars: int = 30,
                  text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` in which no item occurs, all columns kept. Rows with
    NULL or empty text stay."""
    for block in item_blocks(items, min_chars, item_id_col, item_text_col):
        docs = docs.filter(F.size(hits_column(F.col(text_col), block, error_rate)) == 0)
    return docs


def benchmark_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the stored documents, up to one edit in twenty
    characters."""
    return occurrences(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
