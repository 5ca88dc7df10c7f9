"""Document fingerprints that estimate how much of one document another contains.

A fingerprint keeps every hash of a text's overlapping byte windows that falls below a fixed
share of the hash range.  Both documents therefore keep the same hashes of what they share,
whatever their lengths, and the fingerprint of a union is the union of fingerprints.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.shingles import mix
from clinicflow.sources.workbooks import ship_package

#: Bytes in a window, and one in how many window hashes is kept.
WINDOW, SCALE = 12, 16
_BELOW = np.uint64((1 << 64) // SCALE)
_FACTOR = np.uint64(0xA0761D6478BD642F)


def hashes(text: str) -> np.ndarray:
    """The kept hashes of a text, sorted; the smallest one if none is low enough.

    A text shorter than a window has one hash; an empty text has none.
    """
    data = text.encode("utf-8", "surrogatepass")
    if not data:
        return np.empty(0, np.uint64)
    data = data.ljust(WINDOW, b"\0")
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    kept, least = [], np.uint64(0xFFFFFFFFFFFFFFFF)
    for at in range(0, len(words) - 4, 1 << 16):
        part = words[at: at + (1 << 16) + 4]
        own = mix(part[:-4] * _FACTOR + part[4:])
        kept.append(own[own < _BELOW])
        least = min(least, own.min())
    found = np.unique(np.concatenate(kept))
    return found if len(found) else np.array([least])


def to_text(kept: np.ndarray) -> str:
    return base64.b64encode(kept.astype("<u8").tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u8")


def merge(one: str, other: str) -> str:
    """The fingerprint of two texts taken together."""
    return to_text(np.union1d(from_text(one), from_text(other)))


def containment(one: np.ndarray, other: np.ndarray) -> float:
    """Estimated share of the smaller text that the larger one holds, 0 to 1.

    Two empty texts are alike; an empty text and another are not.
    """
    least = min(len(one), len(other))
    if not least:
        return float(len(one) == len(other))
    return len(np.intersect1d(one, other, assume_unique=True)) / least


_OUT = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
    ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
    ("near_edited", pa.float64()), ("near_next", pa.float64())])
OUT_SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")


def _compare(doc_id: int, text: str, own: np.ndarray, following: str, after: np.ndarray) -> tuple:
    cut = len(text) // 3
    edited = text[: len(text) - cut] + following[:cut]
    changed = hashes(edited)
    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
    return (doc_id, len(text), digest, to_text(own), to_text(changed),
            containment(own, changed), containment(own, after))


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document with the next row; the last row of a slice only serves as next."""
    before, rows, size = None, [], 0
    for batch in batches:
        for at in range(batch.num_rows):
            slice_, guest, doc_id, text = (batch.column(i)[at].as_py() for i in range(4))
            own = hashes(text)
            if before and before[0] == slice_ and not before[1]:
                rows.append(_compare(*before[2:], text, own))
                size += len(text)
            before = (slice_, guest, doc_id, text, own)
            if size > 4 << 20:
                yield pa.record_batch([pa.array(v, f.type) for v, f in zip(zip(*rows), _OUT)],
                                      schema=_OUT)
                rows, size = [], 0
    if rows:
        yield pa.record_batch([pa.array(v, f.type) for v, f in zip(zip(*rows), _OUT)], schema=_OUT)


def _slice_of(bounds: list[int]):
    """Number of bounds above ``doc_id``: coarse steps first, then the bounds of one step."""
    step = max(1, int(len(bounds) ** 0.5))
    coarse, fine = F.lit(bounds[step - 1:: step]), F.lit(bounds)
    skipped = F.size(F.filter(coarse, lambda x: x > F.col("doc_id"))) * step
    rest = F.filter(F.slice(fine, skipped + 1, F.lit(step)), lambda x: x > F.col("doc_id"))
    return F.when(F.col("doc_id").isNull(), len(bounds)).otherwise(skipped + F.size(rest))


def fingerprint_with_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited copy of it, and compare them.

    The edited copy has its last third of characters replaced by the beginning of the next
    document, in descending order of id; the first document follows the last.  A null text is
    empty.  Rows that repeat an id are each compared, in an order fixed by their texts; a null
    id comes last.  An empty table gives no rows.  Other columns are ignored.

    Documents are sent, once, to slices of the id range.  Each slice also gets a copy of the
    first document of the next one, so that no slice has to ask another.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = F.percentile_approx("doc_id", [i / n for i in range(1, n)] or [0.5], 20 * n)
    bounds = sorted(set(rows.agg(cuts).first()[0] or [0]), reverse=True)
    sliced = rows.withColumn("slice", _slice_of(bounds))
    firsts = [r for r in sliced.groupBy("slice").agg(                     # one row per slice
        F.max("doc_id").alias("doc_id")).orderBy("slice").collect()]
    if not firsts:
        return spark.createDataFrame([], OUT_SCHEMA)
    guests = [(r["doc_id"], firsts[i - 1]["slice"]) for i, r in enumerate(firsts)]
    guests = spark.createDataFrame(guests, "first long, host int")
    met = sliced.join(F.broadcast(guests), F.col("doc_id").eqNullSafe(F.col("first")), "left")
    places = F.array(F.struct("slice", F.lit(False).alias("guest")),
                     F.struct(F.col("host").alias("slice"), F.lit(True).alias("guest")))
    dealt = met.select(F.explode(places).alias("place"), "doc_id", "text").select(
        "place.slice", "place.guest", "doc_id", "text").where("slice is not null")
    ordered = dealt.repartitionById(len(bounds) + 1, F.col("slice")).sortWithinPartitions(
        "slice", "guest", F.desc_nulls_last("doc_id"), F.xxhash64("text"))
    return ordered.mapInArrow(_compare_neighbours, OUT_SCHEMA)
