"""Packing documents into as few fixed-length training sequences as possible.

Pieces of equal length are interchangeable, so the packing is planned on the number of
pieces per length, a table no longer than a sequence, whatever the corpus holds.  The plan
starts each sequence with the longest pieces left and looks for one, two or three lengths
that fill the gap exactly, as often as all of them are available.  Where no such sum
exists, it adds the longest piece that fits and looks again.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.llm.scratch import Scratch
from clinicflow.llm.tokens import encode_texts, slices
from clinicflow.operators.tables import broadcast_if_small

SEQUENCE_TOKENS = 4096

_PIECES = pa.schema([
    ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
    ("ids", pa.binary()), ("task", pa.int32()), ("place", pa.int64())])
PIECE_SCHEMA = ("doc_id long, piece int, start long, length long, ids binary, "
                "task int, place long")


class Lengths:
    """Available pieces per length, with an index of the lengths and of their pair sums."""

    def __init__(self, counts: dict[int, int], size: int):
        self.size, self.counts, self.bits, self.mirror = size, {}, 0, 0
        for length, n in counts.items():
            self._set(length, n)

    def _set(self, length: int, n: int) -> None:
        self.counts[length] = n
        for name, bit in (("bits", 1 << length), ("mirror", 1 << (self.size - length))):
            old = getattr(self, name)
            setattr(self, name, old | bit if n else old & ~bit)

    def longest(self, most: int) -> int:
        """The longest available length up to ``most``, or 0."""
        return max((self.bits & ((2 << most) - 1)).bit_length() - 1, 0)

    def available(self, lengths: list[int]) -> int:
        """How many times all of ``lengths`` can be taken together."""
        return min(self.counts.get(x, 0) // lengths.count(x) for x in lengths)

    def take(self, lengths: list[int], times: int) -> None:
        for length in lengths:
            self._set(length, self.counts[length] - times)

    def pair(self, total: int, taken: list[int]) -> list[int]:
        """Two available lengths with this sum, the longer one as long as possible."""
        both = self.bits & (self.mirror >> (self.size - total)) if total > 0 else 0
        while both:
            longer = both.bit_length() - 1
            if 2 * longer < total:
                break
            found = [longer, total - longer]
            if self.available(taken + found):
                return found
            both ^= 1 << longer
        return []

    def complement(self, gap: int, taken: list[int]) -> list[int]:
        """One, two or three available lengths that fill ``gap`` exactly, else none."""
        if self.counts.get(gap) and self.available([*taken, gap]):
            return [gap]
        if found := self.pair(gap, taken):
            return found
        first = self.longest(gap - 2) if gap > 2 else 0
        while 3 * first >= gap > 2:
            if self.available([*taken, first]) and (
                    found := self.pair(gap - first, [*taken, first])):
                return [first, *found]
            first = self.longest(first - 1)
        return []


def plan(counts: dict[int, int], size: int) -> list[tuple[list[int], int]]:
    """(lengths in one sequence, number of such sequences), using up all ``counts``."""
    left, out = Lengths(counts, size), []
    while longest := left.longest(size):
        taken = [longest]
        while gap := size - sum(taken):
            if found := left.complement(gap, taken):
                taken += found
                break
            fit = left.longest(gap)
            while fit and not left.available([*taken, fit]):
                fit = left.longest(fit - 1)
            if not fit:
                break
            taken.append(fit)
        times = left.available(taken)
        left.take(taken, times)
        out.append((taken, times))
    return out


class Places:
    """Where the n-th piece of a length goes under a plan."""

    def __init__(self, patterns: list[tuple[list[int], int]]):
        used: dict[int, int] = {}
        rows: dict[int, list[tuple[int, int, int]]] = {}
        sequence = 0
        for lengths, times in patterns:
            offset = 0
            for length in lengths:
                first = used.get(length, 0)
                rows.setdefault(length, []).append((first, sequence, offset))
                used[length] = first + times
                offset += length
            sequence += times
        self.n_sequences = sequence
        self.tables = {k: np.array(v, np.int64).T for k, v in rows.items()}

    def find(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(sequence, offset in it) of pieces given by length and rank in that length."""
        sequences, offsets = np.empty_like(ranks), np.empty_like(ranks)
        order = np.argsort(lengths, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            if len(rows):
                first, sequence, offset = self.tables[int(lengths[rows[0]])]
                at = np.searchsorted(first, ranks[rows], side="right") - 1
                sequences[rows] = sequence[at] + ranks[rows] - first[at]
                offsets[rows] = offset[at]
        return sequences, offsets


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int = 1,
                   size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (its place in the document),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and ``offset``.  Only
    documents longer than ``size`` are cut.  A null text counts as empty and still has its end
    token; repeated or null ids are packed like others; other columns are ignored.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)

    def cut(batches):
        """Pieces of the texts; ``place`` numbers a task's pieces of one length."""
        task, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            for part in slices(batch):
                rows = []
                coded = encode_texts(part.column(1).to_pylist(), shared.value, end_id)
                for doc_id, ids in zip(part.column(0), coded):
                    for piece, start in enumerate(range(0, len(ids) // 4, size)):
                        own = ids[4 * start: 4 * (start + size)]
                        length = len(own) // 4
                        rows.append((doc_id.as_py(), piece, start, length, own, task,
                                     int(seen[length])))
                        seen[length] += 1
                yield pa.record_batch([pa.array(v, f.type) for v, f in zip(zip(*rows), _PIECES)],
                                      schema=_PIECES)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = Scratch(spark, "packing").keep(rows.mapInArrow(cut, PIECE_SCHEMA), "pieces")
    tasks = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    by_length = {r["length"]: r["n"] for r in                       # at most ``size`` rows
                 tasks.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.sparkContext.broadcast(Places(plan(by_length, size)))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        sequences, offsets = places.value.find(lengths.to_numpy(), ranks.to_numpy())
        return pd.DataFrame({"sequence_id": sequences, "offset": offsets})

    before = broadcast_if_small(tasks.select("length", "task", before.alias("before")))
    ranked = pieces.join(before, ["length", "task"])
    placed = ranked.withColumn("at", place("length", F.col("place") + F.col("before")))
    return placed.select("doc_id", "piece", "start", "length", "ids", "at.sequence_id",
                         "at.offset")
