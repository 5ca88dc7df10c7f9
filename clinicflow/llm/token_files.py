"""Token files: a corpus as Huffman-coded token ids, in order of document id.

A folder holds two Parquet datasets.  ``codebook`` has the code length of every id, taken
from the counts of the whole corpus.  ``blocks`` has one row per block of whole documents:
its file's number, the ids before it in that file, the documents with their numbers of ids,
the coded bits and the noted bit offsets.  Blocks decode on their own, in any order.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.llm.huffman import Coder, Decoder, code_lengths
from clinicflow.llm.scratch import Scratch
from clinicflow.llm.tokens import encode_texts, narrow, slices, widen

#: Ids after which a block is closed; a longer document has a longer block of its own.
BLOCK_IDS = 1 << 18

_IDS = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("counts", pa.list_(pa.int64()))])
_BLOCKS = pa.schema([
    ("file", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
    ("payload", pa.binary()), ("offsets", pa.binary())])
_DOCUMENTS = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

#: Each task ends with a row that has no ids but the counts of all ids it gave.
IDS_SCHEMA = "doc_id long, ids binary, counts array<long>"
BLOCK_SCHEMA = ("file int, start long, n_tokens long, doc_ids array<long>, "
                "doc_tokens array<long>, payload binary, offsets binary")
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 0) -> None:
    """Encode every text (null: empty), add ``end_id``, and write the files under ``path``.

    Other columns of ``docs`` are ignored; repeated ids and null ids are kept, nulls first.
    An empty table gives files without blocks.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)

    def tokenize(batches):
        counts = np.zeros(1, np.int64)
        for batch in batches:
            for part in slices(batch):
                texts = part.column(1).to_pylist()
                ids = encode_texts(texts, shared.value, end_id)
                own = np.bincount(np.frombuffer(b"".join(ids), "<u4"), minlength=len(counts))
                own[: len(counts)] += counts
                counts = own
                yield pa.record_batch([part.column(0), pa.array(map(narrow, ids), pa.binary()),
                                       pa.nulls(len(ids), _IDS.field("counts").type)], schema=_IDS)
        yield pa.record_batch([pa.array([x], f.type) for x, f in zip((None, None, counts), _IDS)],
                              schema=_IDS)

    scratch = Scratch(spark, "token-files")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ids = scratch.keep(rows.mapInArrow(tokenize, IDS_SCHEMA), "ids")
    lengths = code_lengths(count_ids(ids))
    book = pa.table({"id": np.arange(len(lengths)), "bits": lengths.astype(np.int32)})
    spark.createDataFrame(book).coalesce(1).write.parquet(f"{path}/codebook")
    ordered = ids.where("ids is not null").select("doc_id", "ids").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_block_writer(lengths), BLOCK_SCHEMA).write.option(
        "compression", "none").parquet(f"{path}/blocks")
    scratch.drop("ids")


def count_ids(ids: DataFrame) -> np.ndarray:
    """How often each id occurs in the corpus; its size is at most that of the vocabulary."""
    each = ids.where("counts is not null").select(F.posexplode("counts").alias("id", "n"))
    sums = each.where("n > 0").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(sums["id"].max()) + 1 if len(sums) else 1, np.int64)
    counts[sums["id"].to_numpy(np.int64)] = sums["n"].to_numpy(np.int64)
    return counts


def _block_writer(lengths: np.ndarray):
    def write(batches):
        coder, file, start = Coder(lengths), TaskContext.get().partitionId(), 0
        doc_ids, ids, size = [], [], 0

        def block():
            payload, offsets = coder.encode(np.concatenate(ids))
            row = [file, start, size, doc_ids, [len(x) for x in ids], payload, offsets]
            return pa.record_batch([pa.array([v], f.type) for v, f in zip(row, _BLOCKS)],
                                   schema=_BLOCKS)

        for batch in batches:
            for doc_id, packed in zip(batch.column(0), batch.column(1)):
                own = widen(packed.as_py())
                doc_ids.append(doc_id.as_py())
                ids.append(own)
                size += len(own)
                if size >= BLOCK_IDS:
                    yield block()
                    doc_ids, ids, start, size = [], [], start + size, 0
        if ids:
            yield block()

    return write


@lru_cache(maxsize=2)
def _decoder(lengths: bytes) -> Decoder:
    return Decoder(np.frombuffer(lengths, np.uint8))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ids of all documents before it, their number, and
    the ids themselves as little-endian unsigned 32-bit integers."""
    book = spark.read.parquet(f"{path}/codebook").orderBy("id").toPandas()
    lengths = book["bits"].to_numpy(np.uint8).tobytes()
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    files = blocks.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("file")) - F.col("size")  # one row per file
    placed = blocks.join(F.broadcast(files.select("file", before.alias("before"))), "file")

    def decode(batches):
        decoder = _decoder(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                ids = decoder.decode(row["payload"], row["offsets"], row["n_tokens"])
                sizes = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(sizes)
                for at in range(0, len(sizes), 256):
                    own = [ids[e - n: e].tobytes()
                           for e, n in zip(ends[at: at + 256], sizes[at: at + 256])]
                    yield pa.record_batch([
                        pa.array(row["doc_ids"][at: at + 256], pa.int64()),
                        pa.array((ends - sizes)[at: at + 256] + row["start"]),
                        pa.array(sizes[at: at + 256]), pa.array(own, pa.binary())],
                        schema=_DOCUMENTS)

    columns = placed.select((F.col("start") + F.col("before")).alias("start"), "n_tokens",
                            "doc_ids", "doc_tokens", "payload", "offsets")
    return columns.mapInArrow(decode, DOCUMENT_SCHEMA)
