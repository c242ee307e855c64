"""Subword pieces with sampled segmentations, and back to text without loss.

A piece vocabulary usually allows many segmentations of a word. Training on
sampled ones instead of always the best makes a model robust to spelling. Here
the probability of a segmentation is the product of its pieces' probabilities,
and one is drawn exactly: forward filtering adds up, for every position of the
lattice, the weight of all ways to reach it; backward sampling then walks from
the end, choosing each piece in proportion. The draws are seeded by the row's
key, so a row gets the same pieces on any cluster and after any retry.

Pieces hold a space only at their start and no line break beside other
characters, so a text falls into stretches (spaces and the word after them) that
are segmented independently, each distinct one of a block of texts filtered
once. A character without a piece is
written as its UTF-8 bytes, as is the character that stands for a space in the
vocabulary; therefore decoding gives back every text exactly.
"""

from __future__ import annotations

import math
import os
import re
import sys
from array import array
from bisect import bisect
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from tidemark.sources.tables import read_table

# Segmentation runs in Python tasks; it is shipped with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MARK = "▁"  # stands for a space in a vocabulary file
STRETCH = re.compile(r"\n| *[^ \n]+| +")
# What is in the lattice at a time: stretches, and characters of distinct ones.
BLOCK_STRETCHES, BLOCK_CHARS = 100_000, 200_000
PART_CHARS = 50_000
PART = re.compile(rf"(?s).{{1,{PART_CHARS}}}[^ \n]*")
TOGETHER_BYTES = 1 << 20  # texts handed on together
DECODED_IDS = 100_000
TOGETHER_CHARS = 24  # one draw has digits enough for the pieces of so many characters
MODEL_FILE = "piece_bpe_32k.model"


def read_pieces(path: str) -> tuple[dict[str, int], list[int], list[float]]:
    """Pieces of a vocabulary file with plain spaces, the ids of the 256 byte
    pieces, and a log-probability by id.

    A vocabulary of merges ranks its pieces but does not weigh them; then the
    probability follows the rank (Zipf's law). Unigram vocabularies hold
    log-probabilities, which are used as they are.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.vocab_size()
    bytes_at = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = {i: model.get_score(i) for i in plain}
    ranked = all(float(s).is_integer() for s in scores.values())
    logs = [-math.log(size)] * size
    for i in plain:
        logs[i] = -math.log(10 - scores[i]) if ranked else scores[i]
    return {model.id_to_piece(i).replace(MARK, " "): i for i in plain}, bytes_at, logs


class PieceTable:
    """Piece ids and weights by the hash of their characters, for arrays."""

    STEP = np.uint64(0x9E3779B97F4A7C15)
    SLOT_BITS = 18

    def __init__(self, pieces: dict[str, tuple[int, float]]):
        size = 1 << self.SLOT_BITS
        self.keys, self.ids, self.weights = np.zeros(size, np.uint64), np.zeros(size, np.int32), np.zeros(size)
        joined, lengths = "".join(pieces), np.array([len(p) for p in pieces])
        sums, ends = self.rolled(joined), np.cumsum(lengths)
        for key, (number, weight) in zip(self.between(sums, ends - lengths, ends).tolist(), pieces.values()):
            at = (key * int(self.STEP) & (1 << 64) - 1) >> 64 - self.SLOT_BITS
            while self.keys[at]:
                at = (at + 1) % size
            self.keys[at], self.ids[at], self.weights[at] = key, number, weight

    def rolled(self, text: str) -> np.ndarray:
        """Running sums from which the hash of any stretch of ``text`` follows."""
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.powers = self.STEP ** np.arange(len(codes) + 1, dtype=np.uint64)
        self.inverse = np.uint64(pow(int(self.STEP), -1, 1 << 64)) ** np.arange(len(codes) + 1, dtype=np.uint64)
        return np.concatenate(([np.uint64(0)], np.cumsum((codes * (codes ^ self.STEP)) * self.powers[:-1], dtype=np.uint64)))

    def between(self, sums: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Hashes of the stretches from ``start`` to ``stop``, wherever they stand."""
        return (sums[stop] - sums[start]) * self.inverse[start]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and weights; weight 0 where there is no such piece."""
        at = (hashes * self.STEP >> np.uint64(64 - self.SLOT_BITS)).astype(np.int64)
        there = np.take(self.keys, at)
        missed = np.flatnonzero((there != hashes) & (there != 0))
        while len(missed):
            at[missed] = (at[missed] + 1) % len(self.keys)
            there = self.keys[at[missed]]
            missed = missed[(there != hashes[missed]) & (there != 0)]
        hit = np.flatnonzero(np.take(self.keys, at) == hashes)
        ids, weights = np.zeros(len(at), np.int32), np.zeros(len(at))
        ids[hit], weights[hit] = self.ids[at[hit]], self.weights[at[hit]]
        return ids, weights


class Segmenter:
    """Samples piece ids of texts; ``sharpness`` is the exponent on a
    segmentation's probability (0: all alike, large: nearly always the best).

    Ordinary stretches of many texts go through the lattice together, as arrays.
    Long ones and those with characters that need several bytes go one by one.
    Which way a stretch takes depends on its characters alone.
    """

    def __init__(self, pieces: dict[str, int], bytes_at: list[int], logs: list[float], sharpness: float):
        self.pieces = {p: (i, math.exp(sharpness * logs[i])) for p, i in pieces.items() if p != MARK}
        self.bytes_at, self.byte_weight = bytes_at, math.exp(sharpness * logs[bytes_at[0]])
        for code in range(128):
            self.pieces.setdefault(chr(code), (bytes_at[code], self.byte_weight))
        self.longest = max(map(len, self.pieces))
        self.single = {p for p in self.pieces if len(p) == 1}
        self.table = PieceTable(self.pieces)

    def edges(self, stretch: str, end: int) -> Iterator[tuple[int, tuple[int, ...], float]]:
        """The ways to reach position ``end`` by one step: where it starts, its
        piece ids and their weight."""
        for start in range(max(0, end - self.longest), end):
            found = self.pieces.get(stretch[start:end])
            if found:
                yield start, (found[0],), found[1]
        char = stretch[end - 1]
        if char not in self.single:
            data = char.encode("utf-8", "surrogatepass")
            yield end - 1, tuple(self.bytes_at[b] for b in data), self.byte_weight ** len(data)

    def alone(self, stretch: str, draw) -> np.ndarray:
        """One segmentation of one stretch, by uniform draws.

        Only one number a position is kept, the logarithm of the weight of all
        ways to reach it; the way back looks the steps up again. So a stretch of
        millions of characters takes a few bytes for each.
        """
        logs = array("d", [0.0])

        def ways(end: int) -> tuple[list, list[float], float]:
            found = list(self.edges(stretch, end))
            top = max(logs[start] for start, _, _ in found)
            return found, list(accumulate(math.exp(logs[start] - top) * weight for start, _, weight in found)), top

        for end in range(1, len(stretch) + 1):
            _, sums, top = ways(end)
            logs.append(top + math.log(sums[-1]))
        at, back = len(stretch), array("i")
        while at:
            found, sums, _ = ways(at)
            at, ids, _ = found[min(bisect(sums, draw() * sums[-1]), len(found) - 1)]
            back.extend(reversed(ids))
        return np.array(back, np.int32)[::-1]

    def forward(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Forward filtering of many stretches: where each begins among all
        positions, its length and, by end position and piece length, the running
        sums of the ways' weights and the pieces' ids."""
        sizes = np.array([len(s) for s in stretches])
        begins = np.cumsum(sizes) - sizes
        rolled = self.table.rolled("".join(stretches))
        order = np.argsort(-sizes, kind="stable")
        weight = np.ones(sizes.sum() + len(sizes))  # one more position per stretch, for its start
        nodes = begins + np.arange(len(sizes))
        sums = np.zeros((sizes.sum(), self.longest))
        ids = np.zeros((sizes.sum(), self.longest), np.int32)
        for end in range(1, sizes.max() + 1):
            rows = order[:np.searchsorted(-sizes[order], -end, "right")]
            at, node, reach = begins[rows] + end, nodes[rows] + end, min(end, self.longest)
            starts = at[:, None] - np.arange(1, reach + 1)
            hashes = (np.take(rolled, at)[:, None] - np.take(rolled, starts)) * np.take(self.table.inverse, starts)
            found, own = self.table.find(hashes.ravel())
            own = own.reshape(starts.shape)
            own *= np.take(weight, node[:, None] - np.arange(1, reach + 1))
            ways = np.cumsum(own, axis=1)
            sums[at - 1, :reach] = ways
            sums[at - 1, reach:] = ways[:, -1:]
            ids[at - 1, :reach] = found.reshape(starts.shape)
            weight[node] = ways[:, -1]
        return begins, sizes, sums, ids

    def sample(self, texts: list[str], keys: list) -> list[np.ndarray]:
        """Piece ids of every text, each drawn by generators seeded with its key.

        Long texts are cut into parts, and each part has its own generator; so a long text is never in the lattice at once, and its draws
        do not depend on the texts beside it.
        """
        out: list[list[np.ndarray]] = [[] for _ in texts]
        block: list[tuple[int, tuple, list[str]]] = []
        distinct: set[str] = set()
        stretches = chars = 0
        for i, (text, key) in enumerate(zip(texts, keys)):
            for number, chunk in enumerate(PART.findall(text) if len(text) > PART_CHARS else [text]):
                part = STRETCH.findall(chunk)
                block.append((i, (key, number) if number else key, part))
                new = set(part) - distinct
                distinct |= new
                chars += sum(map(len, new))
                stretches += len(part)
                if stretches >= BLOCK_STRETCHES or chars >= BLOCK_CHARS:
                    self._sample_block(block, out)
                    block, distinct, stretches, chars = [], set(), 0, 0
        self._sample_block(block, out)
        return [parts[0] if len(parts) == 1 else np.concatenate(parts or [np.empty(0, np.int32)]) for parts in out]

    def _sample_block(self, block: list[tuple[int, tuple, list[str]]], out: list[list[np.ndarray]]) -> None:
        ids = self._block([part for _, _, part in block], [key for _, key, _ in block])
        for (i, _, _), own in zip(block, ids):
            out[i].append(own)

    def _block(self, texts: list[list[str]], keys: list) -> list[np.ndarray]:
        seeds = [np.random.PCG64(xxhash.xxh64_intdigest(repr(k).encode())) for k in keys]
        rngs = [np.random.Generator(s) for s in seeds]
        draws = np.concatenate([r.random(len(t)) for r, t in zip(rngs, texts)] or [np.empty(0)])
        numbers: dict[str, int] = {}
        which = np.array([numbers.setdefault(s, len(numbers)) for t in texts for s in t], np.int64)
        owners = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        together = np.array([len(s) <= TOGETHER_CHARS and self.single.issuperset(s) for s in numbers], bool)
        names = list(numbers)
        steps: list[tuple[np.ndarray, np.ndarray]] = []
        counts = np.zeros(len(which), np.int64)
        if together.any():
            begins, sizes, sums, ids = self.forward([s for s, t in zip(names, together) if t])
            place = np.cumsum(together) - 1
            active = np.flatnonzero(together[which])
            stretch = place[which[active]]
            begin, left, draw = begins[stretch], sizes[stretch], draws[active]
            while len(active):  # backward sampling: the last piece of each first
                end = begin + left - 1
                rows = np.take(sums, end, axis=0)
                mass = np.minimum(draw * rows[:, -1], np.nextafter(rows[:, -1], 0))
                chosen = np.count_nonzero(rows <= mass[:, None], axis=1)
                here = np.arange(len(rows))
                before = np.where(chosen > 0, rows[here, chosen - 1], 0.0)
                # where the draw fell within the chosen piece's share decides the next
                draw = np.clip((mass - before) / (rows[here, chosen] - before), 0.0, 1.0)
                steps.append((active, ids[end, chosen]))
                counts[active] += 1
                left = left - chosen - 1
                more = left > 0
                active, begin, left, draw = active[more], begin[more], left[more], draw[more]
        single = {i: self.alone(names[which[i]], rngs[owners[i]].random)
                  for i in np.flatnonzero(~together[which]).tolist()} if len(which) else {}
        for i, own in single.items():
            counts[i] = len(own)
        stops = np.cumsum(counts)
        flat = np.zeros(stops[-1] if len(stops) else 0, np.int32)
        for back, (active, own) in enumerate(steps, 1):
            flat[stops[active] - back] = own
        for i, own in single.items():
            flat[stops[i] - len(own):stops[i]] = own
        edges = np.concatenate(([0], stops))[np.cumsum([0] + [len(t) for t in texts])]
        return [flat[a:b] for a, b in zip(edges, edges[1:])]


def decoder(pieces: dict[str, int], bytes_at: list[int], size: int) -> list[bytes]:
    """The UTF-8 bytes of every id; ids that write nothing are empty."""
    table = [b""] * size
    for piece, i in pieces.items():
        table[i] = piece.encode()
    for byte, i in enumerate(bytes_at):
        table[i] = bytes([byte])
    return table


def spells(ids: np.ndarray, table: list[bytes], text: str) -> bool:
    """Whether piece ids decode to ``text``, compared a stretch at a time."""
    at, data = 0, text.encode("utf-8", "surrogatepass")
    for first in range(0, len(ids), DECODED_IDS):
        part = b"".join([table[i] for i in ids[first:first + DECODED_IDS].tolist()])
        if not data.startswith(part, at):
            return False
        at += len(part)
    return at == len(data)


def text_column(ids: Column, model: str) -> Column:
    """The text that piece ids spell; NULL for NULL."""
    pieces, bytes_at, logs = read_pieces(model)
    table = decoder(pieces, bytes_at, len(logs))

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        return pd.Series([None if r is None else b"".join([table[i] for i in r.tolist()]).decode() for r in rows],
                         dtype=object)

    return decode(ids)


def default_model() -> str:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encoded(docs: DataFrame, model: str | None = None, sharpness: float = 2.0, id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """``<id_col>, pieces, n_pieces, lossless`` for every row of ``docs``.

    ``pieces`` are the sampled ids and ``lossless`` says whether they decode to
    the very same text. A NULL text has NULL pieces, none in number, and is
    lossless; an empty text has an empty list. Other columns are ignored.

    Tasks take a few texts at a time from each batch and hand their pieces on at
    once, so their memory follows the longest text, not the batch.
    """
    vocabulary = read_pieces(model or default_model())  # read once, here; tasks need no file
    size = len(vocabulary[2])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter, table = Segmenter(*vocabulary, sharpness), decoder(*vocabulary[:2], size)
        for batch in batches:
            lengths = pc.fill_null(pc.binary_length(batch.column(2)), 0).to_numpy(zero_copy_only=False)
            groups = np.cumsum(lengths) // TOGETHER_BYTES
            edges = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(lengths)]
            for first, last in zip(edges, edges[1:]):
                rows = batch.slice(first, last - first)
                keys, texts = rows.column(1).to_pylist(), rows.column(2).to_pylist()
                there = [i for i, t in enumerate(texts) if t is not None]
                ids: list = [None] * len(texts)
                for i, own in zip(there, segmenter.sample([texts[i] for i in there], [keys[i] for i in there])):
                    ids[i] = own
                yield pa.RecordBatch.from_arrays([
                    rows.column(0),
                    pa.array(ids, pa.list_(pa.int32())),
                    pa.array([0 if own is None else len(own) for own in ids], pa.int32()),
                    pa.array([own is None or spells(own, table, t) for own, t in zip(ids, texts)]),
                ], names=[id_col, "pieces", "n_pieces", "lossless"])

    key = F.col(id_col)
    schema = StructType([StructField(id_col, docs.schema[id_col].dataType), StructField("pieces", ArrayType(IntegerType())),
                         StructField("n_pieces", IntegerType()), StructField("lossless", BooleanType())])
    return docs.select(key, key.cast("string").alias("_key"), F.col(text_col).alias("_text")).mapInArrow(encode, schema)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document as sampled pieces."""
    return encoded(read_table(spark, folder, "documents"))
