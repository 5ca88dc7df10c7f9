"""Removal of passages that an earlier document already holds, word for word.

Every run of 13 words is a window, and a window's words go if the same window starts in a document
with a smaller id.  Neighbouring windows whose smallest four-word hash is the same travel
together as one packed string to the bucket of that hash, many buckets to a shelf.  Equal windows
thus meet on one shelf, where sorting brings them side by side, and only their texts decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.scratch import Scratch
from clinicflow.llm.shingles import mix

#: Words in a window, and in the runs whose smallest hash decides a window's bucket.
WINDOW, RUN = 13, 4
#: Packed strings above which a bucket is dealt out anew, window by window.
FULL_BUCKET = 1 << 15
#: Packed strings on a shelf, on average.
SHELF = 1 << 17
#: Words whose packed strings are compared and compressed together before they leave their task.
CHUNK_WORDS = 1 << 21

_SEEDED = np.random.default_rng(4711)
_BYTE = _SEEDED.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[0x20] = 0
_PLACE = _SEEDED.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)

#: Packed strings for a shelf, or, without them, words that are already known to go.
PIECE_SCHEMA = "shelf long, packed binary, bytes int, doc_id long, mark int, start int, words int"
_PIECES = pa.schema([("shelf", pa.int64()), ("packed", pa.binary()), ("bytes", pa.int32()),
                     ("doc_id", pa.int64()), ("mark", pa.int32()), ("start", pa.int32()),
                     ("words", pa.int32())])
SPAN_SCHEMA = "doc_id long, mark int, start int, words int"
_SPANS = pa.schema(list(_PIECES)[3:])


def _zstd() -> pa.Codec:
    return pa.Codec("zstd", compression_level=6)


def words_of(text: str | None) -> list[bytes]:
    """Runs of other bytes than ASCII white space, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").split()


class Words:
    """Words joined by single spaces: where each starts, and a hash of each."""

    def __init__(self, joined: bytes):
        self.joined = joined
        data = np.frombuffer(joined, np.uint8)
        self.starts = np.r_[0, np.flatnonzero(data == 0x20) + 1]
        self.ends = np.r_[self.starts[1:] - 1, len(data)]
        self.hashes = np.empty(len(self.starts), np.uint64)
        for at in range(0, len(self.starts), 1 << 15):  # a part of a long text at a time
            starts = self.starts[at: at + (1 << 15)]
            end = self.ends[at: at + (1 << 15)][-1]
            place = np.arange(starts[0], end) - np.repeat(starts, np.diff(np.r_[starts, end]))
            values = _BYTE[data[starts[0]: end]] * _PLACE[place & 63]
            self.hashes[at: at + (1 << 15)] = mix(np.add.reduceat(values, starts - starts[0]))

    def runs(self, size: int) -> np.ndarray:
        """A hash of each run of ``size`` words."""
        out = np.zeros(len(self.hashes) - size + 1, np.uint64)
        for at in range(size):
            out = out * _BASE + self.hashes[at: at + len(out)]
        return mix(out)

    def text(self, first: int, words: int) -> bytes:
        return self.joined[self.starts[first]: self.ends[first + words - 1]]


def _buckets(words: Words) -> np.ndarray:
    """The smallest hash of the runs inside each window."""
    runs = words.runs(RUN)
    out = runs[: len(runs) - (WINDOW - RUN)]
    for at in range(1, WINDOW - RUN + 1):
        out = np.minimum(out, runs[at: at + len(out)])
    return out


def _first_of_each(buckets: np.ndarray) -> np.ndarray:
    """Where windows of another bucket than the one before begin."""
    return np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])


def _packed(words: Words, full: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Bucket, first word and number of words of each packed string of a text.

    Windows of a full bucket are packed alone, into a bucket for that window.
    """
    buckets = _buckets(words)
    if len(full):
        place = np.searchsorted(full, buckets).clip(0, len(full) - 1)
        buckets = np.where(full[place] == buckets, words.runs(WINDOW), buckets)
    first = _first_of_each(buckets)
    sizes = np.diff(np.r_[first, len(buckets)]) + WINDOW - 1
    return zip(buckets[first].tolist(), first.tolist(), sizes.tolist())


def _count_strings(texts: DataFrame, limit: int) -> tuple[int, np.ndarray]:
    """The number of packed strings in the corpus, and the sorted hashes of full buckets.

    A task reports the buckets in which it has at least two strings, so a bucket that is not
    reported as full holds at most ``limit`` strings and one for each task.
    """
    def count(batches):
        found = [np.empty(0, np.uint64)]
        for batch in batches:
            for text in batch.column(0):
                words = words_of(text.as_py())
                if len(words) >= WINDOW:
                    buckets = _buckets(Words(b" ".join(words)))
                    found.append(buckets[_first_of_each(buckets)])
        buckets, n = np.unique(np.concatenate(found), return_counts=True)
        several = n > 1
        yield pa.record_batch([pa.array([None, *buckets[several].view(np.int64).tolist()], pa.int64()),
                               pa.array(np.r_[n.sum(), n[several]])], names=["bucket", "n"])

    counts = (texts.select("text").mapInArrow(count, "bucket long, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n"))
              .where((F.col("n") > limit) | F.col("bucket").isNull()).toArrow())
    total = sum(n for bucket, n in zip(*counts.to_pydict().values()) if bucket is None)
    return total, np.sort(counts["bucket"].drop_null().to_numpy().view(np.uint64))


def _pack(shelves: int, full):
    """Cut texts into packed strings, and compress those of a chunk of documents by shelf.

    Of equal strings in one chunk, only those of the first document leave the task; the words of
    the others are already known to go.
    """
    def chunk(docs: list[tuple[int, int, bytes]]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        strings, rows = [], []
        for doc_id, mark, joined in sorted(docs, key=itemgetter(0)):
            words, gone = Words(joined), []
            for bucket, first, size in _packed(words, full.value):
                packed = words.text(first, size)
                if known.setdefault(packed, doc_id) == doc_id:
                    strings.append((bucket % shelves, packed, doc_id, mark, first, size))
                elif gone and first <= gone[-1][1]:
                    gone[-1][1] = first + size
                else:
                    gone.append([first, first + size])
            rows += [(doc_id % shelves, None, None, doc_id, mark, first, end - first)
                     for first, end in gone]
        strings.sort(key=itemgetter(0))
        for shelf, own in groupby(strings, key=itemgetter(0)):
            _, packed, *numbers = zip(*own)
            data = np.array(numbers, np.int64).tobytes() + b" ".join(packed)
            rows.append((shelf, _zstd().compress(data, asbytes=True), len(data),
                         None, None, None, len(packed)))
        for at in range(0, len(rows), 1000):
            yield _batch(rows[at: at + 1000], _PIECES)

    def pack(batches):
        docs, size = [], 0
        for batch in batches:
            for doc_id, mark, text in zip(*batch.columns):
                words = words_of(text.as_py())
                if len(words) >= WINDOW:
                    docs.append((doc_id.as_py(), mark.as_py(), b" ".join(words)))
                    size += len(words)
                if size >= CHUNK_WORDS:
                    yield from chunk(docs)
                    docs, size = [], 0
        yield from chunk(docs)

    return pack


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)


def _repeated(words: Words, doc_ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The words, in all packed strings together, where a window begins that a document with a
    smaller id holds too."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    windows = np.flatnonzero(np.arange(len(owner)) <= (np.cumsum(sizes) - WINDOW)[owner])
    hashes = words.runs(WINDOW)[windows]
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    windows = np.sort(windows[order[np.r_[False, same] | np.r_[same, False]]])
    texts = [words.text(at, WINDOW) for at in windows.tolist()]
    owners = doc_ids[owner[windows]].tolist()
    least: dict[bytes, int] = {}
    for text, doc_id in zip(texts, owners):
        if doc_id < least.get(text, doc_id + 1):
            least[text] = doc_id
    return windows[[doc_id > least[text] for text, doc_id in zip(texts, owners)]]


def _compare(shelf: pa.Table) -> pa.Table:
    """Spans of words to remove, from everything that came to one shelf."""
    known = shelf.filter(shelf["packed"].is_null()).select(_SPANS.names)
    numbers, texts = [], []
    for row in shelf.filter(shelf["packed"].is_valid()).select(["packed", "bytes", "words"]).to_pylist():
        data = _zstd().decompress(row["packed"], row["bytes"], asbytes=True)
        numbers.append(np.frombuffer(data, np.int64, 4 * row["words"]).reshape(4, -1))
        texts.append(data[32 * row["words"]:])
    if not texts:
        return known
    doc_ids, marks, starts, sizes = np.concatenate(numbers, axis=1)
    at = _repeated(Words(b" ".join(texts)), doc_ids, sizes)
    ends = np.cumsum(sizes)
    owner = np.searchsorted(ends, at, "right")
    begins = np.r_[True, (np.diff(at) > 1) | (np.diff(owner) > 0)][: len(at)]
    last = at[np.r_[begins[1:], True][: len(at)]]
    owner, first = owner[begins], at[begins]
    found = (doc_ids[owner], marks[owner], starts[owner] + first - (ends - sizes)[owner],
             last - first + WINDOW)
    return pa.concat_tables([known, pa.table([pa.array(x, f.type) for x, f in zip(found, _SPANS)],
                                             schema=_SPANS)])


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(*batch.columns):
            words = words_of(text.as_py())
            kept = np.ones(len(words), bool)
            for span in spans.as_py() or ():
                kept[span["start"]: span["start"] + span["words"]] = False
            text = b" ".join([words[at] for at in np.flatnonzero(kept)])
            rows.append((doc_id.as_py(), len(words), len(words) - int(kept.sum()), text.decode(
                "utf-8", "surrogatepass")))
        if rows:
            yield _batch(rows, _KEPT)


KEPT_SCHEMA = "doc_id long, n_words long, n_removed long, text string"
_KEPT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                   ("text", pa.string())])


def remove_repeats(docs: DataFrame, full_bucket: int = FULL_BUCKET) -> DataFrame:
    """``docs(doc_id, text)`` without the passages that documents with smaller ids hold.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept words joined by one space.
    Windows are judged on the texts as given, and repeats within one document stay.  A null
    text has no words.  A row without an id keeps all words and is compared with nothing; rows that
    repeat an id are equal in rank, so none loses words to another.  Other columns are ignored,
    and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "repeats")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("mark"), "text")
    known = texts.where("doc_id is not null")
    strings, full = _count_strings(known, full_bucket)
    pack = _pack(1 + strings // SHELF, spark.sparkContext.broadcast(full))
    spans = known.mapInArrow(pack, PIECE_SCHEMA).groupBy("shelf").applyInArrow(_compare, SPAN_SCHEMA)
    spans = scratch.keep(spans, "spans").groupBy("doc_id", "mark").agg(
        F.collect_set(F.struct("start", "words")).alias("spans"))
    return texts.join(spans, ["doc_id", "mark"], "left").select("doc_id", "text", "spans").mapInArrow(
        _keep, KEPT_SCHEMA)
