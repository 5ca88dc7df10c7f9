"""Vectors compressed to one byte per part: the number of the nearest entry in a codebook.

A part's nearest entry is found without measuring the distance to every entry.  The entries
are sorted by each component, and a mask of bits notes which entries come before each place.
The distance to some entry gives a radius, the radius a range of places per component and each
range a mask; the entries in all masks are the only candidates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.scratch import Scratch

#: Parts of a vector, entries of a codebook (64 at most: one bit each), rounds of refinement.
PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Components become whole multiples of one ``SCALE``-th.
SCALE = 4096


class Codebook:
    """The entries for one part of the vectors, sorted by each component."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.ranked = np.take_along_axis(entries, order, axis=0)
        bits = np.uint64(1) << order.astype(np.uint64)
        self.before = np.zeros((len(entries) + 1, entries.shape[1]), np.uint64)
        np.bitwise_or.accumulate(bits, axis=0, out=self.before[1:])
        self.first = order[:, 0]

    def _distance(self, rows: np.ndarray, numbers: np.ndarray | int) -> np.ndarray:
        return ((rows - self.entries[numbers]) ** 2).sum(axis=1)

    def candidates(self, rows: np.ndarray) -> np.ndarray:
        """A mask per row of the entries that no component shows to be too far."""
        near = np.searchsorted(self.ranked[:, 0], rows[:, 0]).clip(0, len(self.entries) - 1)
        # One more than the root, so that rounding excludes no entry.
        radius = np.sqrt(self._distance(rows, self.first[near])).astype(np.int64) + 1
        masks = np.full(len(rows), ~np.uint64(0))
        for at in range(rows.shape[1]):
            low = np.searchsorted(self.ranked[:, at], rows[:, at] - radius, "left")
            high = np.searchsorted(self.ranked[:, at], rows[:, at] + radius, "right")
            masks &= self.before[high, at] ^ self.before[low, at]
        return masks

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each row, ties to the lower number, and its squared distance."""
        masks = self.candidates(rows)
        best = np.zeros(len(rows), np.int64)
        least = np.full(len(rows), np.iinfo(np.int64).max)
        for number in range(len(self.entries)):
            asked = np.flatnonzero(masks >> np.uint64(number) & np.uint64(1))
            far = self._distance(rows[asked], number)
            closer = far < least[asked]
            best[asked[closer]], least[asked[closer]] = number, far[closer]
        return best, least


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``label`` and the components as ``floor(scale * x)``.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(finite).select("vec_id", "label", whole.alias("vector"))


def _rows(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of parts, filled up with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.zeros((len(column), PARTS * width), np.int64)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return rows.reshape(len(column), PARTS, width)


def train_codebooks(vectors: DataFrame, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks for the parts of ``vectors(vec_id, vector)``: parts, entries, components.

    They start as the parts of the vectors with the smallest ids.  Each round replaces every
    entry by the mean, rounded down, of the parts nearest to it over the whole table.  A vector is cut
    into ``PARTS`` equal parts of the longest vector's length; shorter ones, and a last part
    that is not full, count as filled up with zeros.  An empty table gives no entries.
    """
    width = -(-(vectors.agg(F.max(F.size("vector"))).first()[0] or 1) // PARTS)
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector")
    column = first.toArrow()["vector"].combine_chunks()
    books = _rows(column, width).transpose(1, 0, 2)

    def sums(batches):
        total = np.zeros((*books.shape[:2], width + 1), np.int64)
        own = [Codebook(x) for x in books]
        for batch in batches:
            rows = _rows(batch.column(0), width)
            for part, book in enumerate(own):
                numbers, _ = book.nearest(rows[:, part])
                np.add.at(total[part, :, :-1], numbers, rows[:, part])
                total[part, :, -1] += np.bincount(numbers, minlength=len(book.entries))
        place = np.flatnonzero(total)
        yield pa.record_batch([pa.array(place), pa.array(total.ravel()[place])], names=["place", "n"])

    for _ in range(rounds):
        added = (vectors.select("vector").mapInArrow(sums, "place long, n long")
                 .groupBy("place").agg(F.sum("n").alias("n")).toArrow())
        total = np.zeros((*books.shape[:2], width + 1), np.int64)
        total.ravel()[added["place"].to_numpy()] = added["n"].to_numpy()
        used = total[..., -1:]
        books = np.where(used > 0, total[..., :-1] // np.maximum(used, 1), books)
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``codes`` (one byte per part) and ``error``, the squared distance
    between a vector and what its codes stand for."""
    width = books.shape[2]
    schema = vectors.select("vec_id", "label").schema.add("codes", "binary").add("error", "long")

    def encode(batches):
        own = [Codebook(x) for x in books]
        for batch in batches:
            rows = _rows(batch.column(2), width)
            found = [book.nearest(rows[:, part]) for part, book in enumerate(own)]
            codes = np.stack([x[0] for x in found], axis=1).astype(np.uint8)
            error = np.sum([x[1] for x in found], axis=0)
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array([x.tobytes() for x in codes], pa.binary()),
                 pa.array(error)], names=["vec_id", "label", "codes", "error"])

    return vectors.select("vec_id", "label", "vector").mapInArrow(encode, schema)


def decode_vectors(codes: list[bytes], books: np.ndarray) -> np.ndarray:
    """The whole-number vectors that codes stand for, one row each."""
    numbers = np.frombuffer(b"".join(codes), np.uint8).reshape(-1, PARTS)
    return books[np.arange(PARTS), numbers].reshape(len(numbers), -1)


def compress_vectors(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Train codebooks on ``vectors(vec_id, embedding, label)`` and encode every vector with them.

    Adds ``label_error``, the errors summed over all vectors of the same label, null ones together.
    Repeated rows are each coded, and so are rows without an id.  Figures are exact while squared
    distances stay below 2 to the power 53.  Other columns are ignored.
    """
    scratch = Scratch(vectors.sparkSession, "vector-codes")
    rows = scratch.keep(whole_vectors(vectors), "rows")
    books = train_codebooks(rows)
    codes = scratch.keep(encode_vectors(rows, books), "codes")
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of"))).drop("of"), books
