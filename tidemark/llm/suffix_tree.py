"""Scoring texts by a language model with a probabilistic suffix tree over words.

A state of the tree is a sequence of up to ``depth`` words, with the words that
follow it. A sequence becomes a state only if what follows it diverges enough
from what the sequence one word shorter predicts, and only states are made
longer, by words that they often follow. Each distribution is smoothed towards the shorter state's: every count
gives up a small part (absolute discounting), which is shared out as the shorter
state would. A word is first predicted from the longest run of words before
it that is a state, and without any from the words' counts.

The tree stands in every task, so it holds only what is frequent: words of a
fixed number, and continuations that make up at least ``min_share`` of all
training tokens. Everything else is counted too, however rare: every sequence of
up to four words, of any words, that the training texts repeat. These counts grow
with the corpus and never stand in one place. The texts are dealt into parts of
bounded size. Each part sends its distinct sequences, as 64-bit hashes, to tasks
that add up a range of hashes each, and gets their counts back. They correct the
tree's prediction, so a passage that occurs twice in any corpus is recognised.

A sequence is repeated only if its parts are. So words and pairs are counted
first, and longer sequences only where all their pairs are repeated.

Looking words up takes long. It is done once: the texts are written as word
numbers, and hashes of the words without one, which all later steps read.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import new_folder, read_table, write_version

# Counting and scoring run in Python tasks; the code is shipped with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLICE_BYTES = 2 ** 23  # of text that is split into words at once
SLICE_TEXTS = 500  # whose continuations are counted at once
FLUSH_TOKENS = 4_000_000
PRIOR = 0.1
BITS = 18  # of a word's number; the numbers after the frequent words stand for:
FREQUENT_WORDS = 100_000
LONGEST = 4  # words of a sequence counted beyond the tree
PART_TOKENS = 1_000_000
TRUST = 0.1  # greatest weight of a longer sequence against shorter ones
START, END, OTHER, ALL = (2 ** BITS - i for i in (1, 2, 3, 4))
SPREAD = 0x9E3779B97F4A7C15  # odd, so that multiplying by it can be undone
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
SOLID = np.array([not bytes([i]).isspace() for i in range(256)])


def text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Binary ``texts`` in order, a bounded number of bytes at a time."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1
    for first, last in zip([0, *cuts], [*cuts, len(texts)]):
        yield texts[first:last]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of binary UTF-8 ``texts`` one after another, and their number in
    each: runs without ASCII white space, A-Z lower-cased. NULL has none."""
    texts = pc.fill_null(texts.cast(pa.binary()), b"")
    if not pc.any(pc.greater(pc.binary_length(texts), 0)).as_py():
        return pa.array([], pa.binary()), np.zeros(len(texts), np.int64)
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    solid = SOLID[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    begins = ends[:-1][np.diff(ends) > 0]
    first[begins] = solid[begins]
    numbers = np.diff(np.searchsorted(np.flatnonzero(first), ends))
    offsets = np.append(np.flatnonzero(first[solid]), np.count_nonzero(solid)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(LOWER[data[solid]])]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers), numbers


def word_counts(texts: DataFrame) -> DataFrame:
    """``word (binary), n``: how often each word occurs in ``texts (text)``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in text_slices(batch["text"]):
                found = pc.value_counts(split_words(some)[0])
                yield pa.record_batch({"word": found.field("values"), "n": found.field("counts")})

    parts = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "word binary, n bigint")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Totals:
    """Training counts: documents (each ends once), words, distinct words, and
    those seen once and twice."""

    documents: int
    words: int
    distinct: int
    once: int
    twice: int

    @property
    def tokens(self) -> int:
        return self.words + self.documents

    def base(self, count: int) -> float:
        """log10 probability by count alone, with an end as one more token."""
        kinds = self.distinct + (self.documents > 0)
        return math.log10((count + PRIOR) / (self.tokens + PRIOR * (kinds + 1)))

    def bases(self, counts: np.ndarray) -> np.ndarray:
        return np.log10(counts + PRIOR) - math.log10(PRIOR) + self.base(0)

    @property
    def discount(self) -> float:
        return min(0.9, max(0.1, self.once / max(1, self.once + 2 * self.twice)))

    def chance(self, count: int) -> float:
        """Probability of a token by its count, less the discount. The discounts
        are shared by the words that the corpus has not shown yet, whose number
        is estimated from those seen once and twice (Chao's estimate); none of
        them is likelier than a word seen once."""
        if count:
            return (count - self.discount) / self.tokens
        unseen = max(1.0, self.once ** 2 / (2 * max(1, self.twice)))
        shared = self.discount * max(1, self.distinct) / unseen
        return min(shared, 1 - self.discount) / max(1, self.tokens)

    def chances(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, (counts - self.discount) / max(1, self.tokens), self.chance(0))


@dataclass(frozen=True)
class Level:
    """The states of one length.

    A state's key is the number of the state one word shorter and the word put
    before it; a continuation's key is the state's number and the next word.
    """

    states: np.ndarray
    escape: np.ndarray  # per state: what is left to the shorter state
    continuations: np.ndarray
    share: np.ndarray

    @cached_property
    def state_index(self) -> pd.Index:
        return pd.Index(self.states)

    @cached_property
    def continuation_index(self) -> pd.Index:
        return pd.Index(self.continuations)

    def predict(self, state: np.ndarray, following: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Probabilities of the next words, given the shorter states' ones."""
        at = self.continuation_index.get_indexer((state << BITS) | following)
        shares = np.where(at >= 0, self.share[at], 0.0) if len(self.share) else 0.0
        return shares + self.escape[state] * shorter


@dataclass(frozen=True)
class SuffixTree:
    """Probabilities of the frequent words, and the states above them."""

    chances: np.ndarray  # by number; 1 for START and OTHER
    levels: tuple[Level, ...] = ()

    def states(self, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per length from 0: places in ``tokens`` that follow a state, and its
        number. As END never stands in a state, none reaches into the text before."""
        at = np.flatnonzero(tokens != START)
        state = np.zeros(len(at), np.int64)
        yield at, state
        for length, level in enumerate(self.levels, 1):
            state = level.state_index.get_indexer((state << BITS) | tokens[at - length])
            at, state = at[state >= 0], state[state >= 0]
            yield at, state

    def probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Each token's probability; for OTHER the factor on the word's own."""
        result = self.chances[tokens]
        for level, (at, state) in zip((None, *self.levels), self.states(tokens)):
            if level:
                result[at] = level.predict(state, tokens[at], result[at])
        return result

    def after(self, state: np.ndarray, following: np.ndarray, length: int) -> np.ndarray:
        """Probabilities of words after states of one length."""
        if not length:
            return self.chances[following]
        level = self.levels[length - 1]
        return level.predict(state, following, self.after(level.states[state] >> BITS, following, length - 1))


def numbered(text: Column, numbers: dict[bytes, int]) -> Column:
    """Per text: its words' numbers between START and END, the low 16 bits apart
    from the high ones, and a 64-bit hash of each word without a number."""
    known, values = pa.array(numbers, pa.binary()), np.array([*numbers.values(), OTHER], np.int32)

    def grouped(items: np.ndarray, sizes: np.ndarray) -> pa.Array:
        offsets = np.append(0, np.cumsum(sizes) * items.itemsize).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(items)])

    def number(texts: pa.Array) -> pa.Array:
        words, sizes = split_words(texts)
        found = values[pc.fill_null(pc.index_in(words, value_set=known), -1).to_numpy(zero_copy_only=False)]
        ends = np.cumsum(sizes + 2)
        tokens = np.empty(len(words) + 2 * len(texts), np.int32)
        inside = np.ones(len(tokens), bool)
        inside[ends - 1] = inside[ends - sizes - 2] = False
        tokens[inside], tokens[ends - 1], tokens[ends - sizes - 2] = found, END, START
        other = found == OTHER
        hashes = pd.util.hash_array(words.filter(pa.array(other)).to_numpy(zero_copy_only=False), categorize=False)
        others = np.diff(np.append(0, np.cumsum(other))[np.append(0, np.cumsum(sizes))])
        return pa.StructArray.from_arrays(
            [grouped(tokens.astype(np.uint16), sizes + 2), grouped((tokens >> 16).astype(np.uint8), sizes + 2),
             grouped(hashes, others)], ["tokens", "high", "others"])

    @F.arrow_udf("tokens binary, high binary, others binary")
    def number_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays([number(some) for some in text_slices(texts)])

    return number_all(text.cast("binary"))


def joined(values: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    """The numbers packed in binary ``values``, one after another."""
    return np.frombuffer(b"".join(values.to_pylist()), kind)


def sequence(texts: pa.Table | pa.RecordBatch) -> np.ndarray:
    """The word numbers of texts packed by :func:`numbered`, one after another."""
    return joined(texts["tokens"], np.uint16) | joined(texts["high"], np.uint8).astype(np.int32) << 16


def continuation_counts(docs: DataFrame, tree: SuffixTree, least: float = 1, ranges: int = 1) -> DataFrame:
    """``context, next, n`` of ``docs``, packed by :func:`numbered`: what follows each
    sequence of one frequent word and a longest state of ``tree`` at ``least`` so
    often, and under ALL how often the sequence occurs.

    A longer sequence is never more frequent than its parts. So none is counted
    whose parts are not in the tree; in most texts this leaves little to count.
    Each task adds up one of the ``ranges`` of keys.
    """
    def keys_of(tokens: np.ndarray) -> np.ndarray:
        *_, (at, state) = tree.states(tokens)
        stored = np.ones(len(tokens), bool)
        if tree.levels:
            stored[:] = False
            stored[at] = tree.levels[-1].continuation_index.get_indexer((state << BITS) | tokens[at]) >= 0
        before = tokens[at - len(tree.levels) - 1]
        usable = (before != END) & (before != OTHER) & stored[at - 1]
        at, context = at[usable], ((state << BITS) | before)[usable] << BITS
        pairs = (context | tokens[at])[stored[at] & (tokens[at] != OTHER)]
        return np.concatenate([context | ALL, pairs]).astype(np.uint64) * np.uint64(SPREAD)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for first in range(0, len(batch), SLICE_TEXTS):
                found.append(keys_of(sequence(batch[first:first + SLICE_TEXTS])))
                size += len(found[-1])
                if size > FLUSH_TOKENS:
                    yield packed_ranges(*np.unique(np.concatenate(found), return_counts=True), ranges)
                    found, size = [], 0
        if size:
            yield packed_ranges(*np.unique(np.concatenate(found), return_counts=True), ranges)

    def add(counted: pa.Table) -> pa.Table:
        keys = np.concatenate(unpacked_keys(counted["keys"]))
        order, rank = ranked(keys)
        n = np.bincount(rank, np.concatenate(unpacked(counted["n"], np.int32))[order]).astype(np.int64)
        keys = (keys[order][np.diff(rank, prepend=-1) > 0][n >= least] * np.uint64(pow(SPREAD, -1, 2 ** 64))).astype(np.int64)
        return pa.table({"context": keys >> BITS, "next": keys & (2 ** BITS - 1), "n": n[n >= least]})

    parts = docs.select("tokens", "high").mapInArrow(count, "range bigint, keys binary, n binary")
    return parts.groupBy("range").applyInArrow(add, "context bigint, next bigint, n bigint")


def diverging(counts: DataFrame, tree: SuffixTree, min_gain: float) -> DataFrame:
    """``context, next, n, total`` of the contexts in ``counts`` worth a state.

    Continuations that ``counts`` leaves out count together as one. The
    log-likelihood that a context gains over the state one word shorter must
    reach ``min_gain`` for each continuation it would store.
    """
    @F.pandas_udf("double")
    def expected(context: pd.Series, following: pd.Series) -> pd.Series:
        return pd.Series(tree.after(context.to_numpy() >> BITS, following.to_numpy(), len(tree.levels)))

    totals = counts.filter(F.col("next") == ALL).select("context", F.col("n").alias("total"))
    kept = counts.filter(F.col("next") != ALL).join(totals, "context")
    gain = F.sum(F.col("n") * F.log(F.col("n") / (F.col("total") * F.col("expected"))))
    rest, rest_expected = F.col("total") - F.col("seen"), F.greatest(1 - F.col("expected"), F.lit(1e-9))
    worth = (kept.withColumn("expected", expected("context", "next")).groupBy("context", "total")
                 .agg(gain.alias("gain"), F.sum("n").alias("seen"), F.sum("expected").alias("expected"),
                      F.count("*").alias("size"))
                 .filter(F.col("gain") + F.when(rest > 0, rest * F.log(rest / F.col("total") / rest_expected)).otherwise(0)
                         >= min_gain * F.col("size")))
    return kept.join(worth.select("context"), "context", "left_semi").select("context", "next", "n", "total")


def level_of(rows: pd.DataFrame, discount: float) -> Level:
    """The states and smoothed distributions of ``rows (context, next, n, total)``."""
    rows = rows.sort_values(["context", "next"])
    states, first, state = np.unique(rows["context"].to_numpy(np.int64), return_index=True, return_inverse=True)
    share = (rows["n"].to_numpy(float) - discount) / rows["total"].to_numpy(float)
    return Level(states, 1 - np.bincount(state, share, len(states)),
                 (state.astype(np.int64) << BITS) | rows["next"].to_numpy(np.int64), share)


def packed(values: np.ndarray) -> bytes:
    """Integers as bytes, all first bytes first: like this they compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpacked(values: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    size = np.dtype(kind).itemsize
    return [np.frombuffer(v, np.uint8).reshape(size, -1).T.copy().view(kind).ravel() for v in values.to_pylist()]


def packed_ranges(keys: np.ndarray, n: np.ndarray, ranges: int) -> pa.RecordBatch:
    """``range, keys, n``: sorted distinct 64-bit ``keys`` and their numbers, in as
    many equal ranges of all possible keys. Keys are kept as steps from the last one."""
    cuts = np.searchsorted(keys, np.arange(1, ranges, dtype=np.uint64) * np.uint64((2 ** 64 - 1) // ranges))
    rows = [(i, packed(np.diff(keys[first:last], prepend=np.uint64(0))), packed(n[first:last].astype(np.int32)))
            for i, (first, last) in enumerate(zip([0, *cuts], [*cuts, len(keys)])) if last > first]
    columns = zip(*rows) if rows else ((), (), ())
    return pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.binary(), pa.binary()))],
                           ["range", "keys", "n"])


def unpacked_keys(values: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.cumsum(steps, dtype=np.uint64) for steps in unpacked(values, np.uint64)]


def ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of ``keys`` in their order, and in this order the number of
    smaller distinct keys."""
    order = np.argsort(keys)
    ordered = keys[order]
    return order, np.cumsum(np.diff(ordered, prepend=ordered[:1]) != 0)


def mixed(keys: np.ndarray) -> np.ndarray:
    """64-bit keys spread evenly, different ones to different ones."""
    keys = keys + np.uint64(SPREAD)  # no short number becomes zero
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)


class Part:
    """Some of the texts, whose sequences are counted together.

    ``counts[k]`` holds, per token, how often the ``k + 1`` words that end there
    occur in all training texts. Where a shorter sequence tells that it is at
    most once, it is not asked for.
    """

    def __init__(self, texts: pa.Table, answers: pa.Table | None = None):
        self.tokens = sequence(texts)
        self.starts = np.flatnonzero(self.tokens == START)
        sizes = np.diff(self.starts, append=len(self.tokens))
        self.own = np.repeat(texts["training"].to_numpy(), sizes)
        self.place = np.arange(len(self.tokens), dtype=np.int32) - np.repeat(self.starts.astype(np.int32), sizes)
        self.words = self.tokens.astype(np.uint64)
        self.words[self.tokens == OTHER] = joined(texts["others"], np.uint64)
        self.counts = [self.own.astype(np.int64) for _ in range(LONGEST)]
        self.asked = {0: np.flatnonzero(self.tokens == OTHER), 1: np.flatnonzero(self.place)}
        if answers:
            answers = answers.sort_by([("step", "ascending"), ("range", "ascending")])
            for step in range(answers["step"][-1].as_py() + 1):
                self.answer(unpacked(answers.filter(pc.field("step") == step)["counts"], np.int64))

    def answer(self, counts: list[np.ndarray]) -> None:
        """Take the counts of the keys asked for, and ask for longer sequences."""
        order, rank = ranked(self.wanted())
        found = np.empty(len(order), np.int64)
        found[order] = np.concatenate(counts)[rank]
        for length, places in self.asked.items():
            self.counts[length][places], found = found[:len(places)], found[len(places):]
        repeated = self.counts[1] > 1
        places = np.flatnonzero((self.place > 1) & (self.counts[1] > self.own) & np.roll(repeated, 1))
        self.asked = {}
        for length in range(2, LONGEST):
            self.asked[length] = places
            places = places[(self.place[places] > length) & repeated[places - length]]

    def keys(self, length: int, places: np.ndarray) -> np.ndarray:
        """Hashes of the words that end at ``places``, with ``length`` words before them."""
        keys = mixed(self.words[places])
        for before in range(1, length + 1):
            keys = mixed(keys * np.uint64(0xD6E8FEB86659FD93) + self.words[places - before])
        return keys

    def wanted(self) -> np.ndarray:
        return np.concatenate([self.keys(length, places) for length, places in self.asked.items()])

    def questions(self, ranges: int) -> pa.RecordBatch:
        """``range, keys, n``: those asked for, and their number in this part's
        training texts."""
        own = np.concatenate([self.own[places] for places in self.asked.values()])
        wanted = self.wanted()
        keys, n = np.unique(wanted, return_counts=True)
        if not own.all():
            n -= np.unique(np.concatenate([keys, wanted[~own]]), return_counts=True)[1] - 1
        return packed_ranges(keys, n, ranges)


def sequence_counts(texts: DataFrame, answers: DataFrame | None, parts: int) -> DataFrame:
    """``part, range, counts``: for every part of ``texts (part, training, tokens,
    others)`` how often the sequences it asks for occur in all training texts.

    Each part sends a sequence once, to the task that adds up its range of keys.
    """
    def ask(texts: pa.Table, answers: pa.Table | None = None) -> pa.Table:
        if not len(texts):
            return pa.table({name: pa.array([], kind) for name, kind in (
                ("part", pa.int64()), ("range", pa.int64()), ("keys", pa.binary()), ("n", pa.binary()))})
        asked = pa.table(Part(texts, answers).questions(parts))
        return asked.add_column(0, "part", pa.array([texts["part"][0].as_py()] * len(asked), pa.int64()))

    def add(asked: pa.Table) -> pa.Table:
        keys = unpacked_keys(asked["keys"])
        order, rank = ranked(np.concatenate(keys))
        counts = np.empty(len(order), np.int64)
        counts[order] = np.bincount(rank, np.concatenate(unpacked(asked["n"], np.int32))[order])[rank]
        return pa.table({"part": asked["part"], "range": asked["range"], "counts": pa.array(
            [packed(c) for c in np.split(counts, np.cumsum([len(k) for k in keys])[:-1])], pa.binary())})

    schema = "part bigint, range bigint, keys binary, n binary"
    groups = texts.groupBy("part")
    asked = (groups.cogroup(answers.groupBy("part")).applyInArrow(ask, schema) if answers
             else groups.applyInArrow(lambda texts: ask(texts), schema))
    return asked.groupBy("range").applyInArrow(add, "part bigint, range bigint, counts binary")


def free_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of finished queries now. It does so once
    the driver's JVM has collected them as garbage, which may come too late for
    the disks when steps that shuffle much follow each other."""
    spark.sparkContext._jvm.System.gc()


def part_scores(texts: DataFrame, answers: DataFrame, tree: SuffixTree, top: list[int], totals: Totals) -> DataFrame:
    """``id, training, n_tokens, n_known, base, score`` of numbered ``texts``.

    The tree's prediction is corrected by ever longer sequences before the word,
    as far as they are repeated: by the share of their occurrences that the word
    follows, weighed by their number.
    """
    frequent = np.zeros(2 ** BITS, np.int64)
    frequent[:len(top)] = top
    frequent[[START, END]] = totals.documents

    def add(texts: pa.Table, answers: pa.Table) -> pa.Table:
        part = Part(texts, answers)
        tokens, others = part.tokens, part.tokens == OTHER
        words = np.where(others, part.counts[0], frequent[tokens])
        likely = tree.probabilities(tokens)
        likely[others] *= totals.chances(words[others])
        part.counts[0] = words
        for length in range(1, LONGEST):
            before = np.roll(part.counts[length - 1], 1)
            at = np.flatnonzero((part.place >= length) & (before > 1))
            total = before[at]
            trust = TRUST * (1 - 1 / total)
            likely[at] = trust * part.counts[length][at] / total + (1 - trust) * likely[at]
        real = tokens != START

        def summed(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, part.starts)

        return pa.table({
            "id": texts["id"], "training": texts["training"], "n_tokens": summed(real.astype(np.int64)),
            "n_known": summed((real & (words > 0)).astype(np.int64)),
            "base": summed(np.where(real, totals.bases(words), 0.0)), "score": summed(np.log10(likely))})

    kind = texts.schema["id"].dataType.simpleString()
    return texts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        add, f"id {kind}, training boolean, n_tokens bigint, n_known bigint, base double, score double")


def grown_tree(texts: DataFrame, counts: list[int], totals: Totals, folder: str, depth: int,
               min_share: float, min_gain: float) -> SuffixTree:
    """The suffix tree of training ``texts``, packed by :func:`numbered`, over the
    frequent words, whose ``counts`` stand in the order of their numbers."""
    least = max(2, min_share * totals.tokens)
    chances = np.ones(2 ** BITS)
    chances[:len(counts)] = [totals.chance(n) for n in counts]
    chances[END] = totals.chance(totals.documents)
    tree = SuffixTree(chances)
    for _ in range(depth):
        counted = continuation_counts(texts, tree, least, 1 + totals.tokens // PART_TOKENS)
        found = write_version(counted, f"{folder}/continuations")
        rows = diverging(texts.sparkSession.read.parquet(found), tree, min_gain).toArrow().to_pandas()
        if rows.empty:
            break
        tree = SuffixTree(chances, (*tree.levels, level_of(rows, totals.discount)))
    return tree


def totals_of(counts: DataFrame, documents: int) -> tuple[Totals, int]:
    """The totals of ``counts (word, n)``, and the count that the frequent words reach."""
    kinds = {r.n: r.kinds for r in counts.groupBy("n").agg(F.count("*").alias("kinds")).orderBy(F.desc("n")).collect()}
    reached = np.cumsum([*kinds.values()])
    least = [*kinds, 1][np.searchsorted(reached, FREQUENT_WORDS)]
    words = sum(n * number for n, number in kinds.items())
    return Totals(documents, words, sum(kinds.values()), kinds.get(1, 0), kinds.get(2, 0)), least


def scores(docs: DataFrame, training: Column, folder: str, depth: int = 3, min_share: float = 5e-7,
           min_gain: float = 4.0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, training, n_tokens, n_known, train_tokens, base_score, score``
    for every row of ``docs``; the model learns from those where ``training``.

    Tokens are the words and one end. ``n_known`` of them occur in training.
    ``base_score`` is the text's log10 probability by smoothed counts alone and
    ``score`` that of the model. A NULL text counts as empty, a NULL
    ``training`` as false. Rows with the same id are scored as one. Other
    columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(training, F.lit(False)).alias("training"),
                       F.col(text_col).alias("text"))
    counts = spark.read.parquet(write_version(word_counts(rows.filter("training")), f"{folder}/counts"))
    totals, least = totals_of(counts, rows.filter("training").count())
    top = counts.filter(F.col("n") >= least).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    numbers = {word: i for i, word in enumerate(top["word"].to_pylist())}
    top = top["n"].to_pylist()
    texts = rows.select("id", "training", numbered(F.col("text"), numbers).alias("t")).select("id", "training", "t.*")
    texts = spark.read.parquet(write_version(texts, f"{folder}/texts"))
    tree = grown_tree(texts.filter("training"), top, totals, folder, depth, min_share, min_gain)

    size = texts.agg(F.sum(F.octet_length("high"))).first()[0] or 0
    parts = 1 + size // PART_TOKENS
    texts = texts.withColumn("part", F.pmod(F.xxhash64("id", "tokens", "high"), F.lit(parts)))
    answers = None
    for step in range(2):
        free_shuffles(spark)
        found = sequence_counts(texts, answers, parts).withColumn("step", F.lit(step))
        found = spark.read.parquet(write_version(found, f"{folder}/sequences"))
        answers = answers.unionByName(found) if answers else found
    free_shuffles(spark)
    summed = part_scores(texts, answers, tree, top, totals).groupBy("id").agg(
        F.max("training").alias("training"), *[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "score")])
    return summed.select(
        F.col("id").alias(id_col), "training", "n_tokens", "n_known",
        F.lit(totals.tokens).cast("bigint").alias("train_tokens"),
        F.col("base").alias("base_score"), "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every stored document by a model of nine tenths of
    them; a checksum of the id holds the others out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scored = scores(read_table(spark, folder, "documents"), ~held_out, new_folder(spark, "suffix-tree"))
    return scored.withColumn("held_out", ~F.col("training")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
