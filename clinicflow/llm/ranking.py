"""Ranked word search over a corpus, from an index of posting lists in segments of documents.

A query treats its terms by the length of their lists.  The short lists are added up first, term
by term.  Their sums then count as one more list beside the long ones, and all of these
are read together, document by document, skipping every stretch of documents whose highest
possible score cannot reach the best ones found so far.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.llm.scratch import Scratch

#: Terms after which a segment is closed; a longer document has a segment of its own.
SEGMENT_TERMS = 1 << 20
#: A list is long if it holds at least one in so many of a segment's documents.
LONG = 8
#: Neighbouring documents that are skipped or scored together.
STRETCH = 128
#: Terms of the queries that are sent to all tasks at once.
QUERY_TERMS = 200_000

#: Letters and digits, and everything outside ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_TO_TERMS = bytes(c + 32 if c in _CAPITALS else c if c > 127 or chr(c).isalnum() else 32
                  for c in range(256))

INDEX_SCHEMA = "segment long, term string, docs array<int>, counts array<int>, doc_ids array<long>"
_INDEX = pa.schema([("segment", pa.int64()), ("term", pa.string()), ("docs", pa.list_(pa.int32())),
                    ("counts", pa.list_(pa.int32())), ("doc_ids", pa.list_(pa.int64()))])


def document_terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, A-Z lower-cased, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TO_TERMS).split()


def query_terms(text: Column) -> Column:
    """The same terms as an array column."""
    capitals = _CAPITALS.decode()
    return F.regexp_extract_all(F.translate(text, capitals, capitals.lower()), F.lit(TERM), F.lit(0))


class _Numbers(dict):
    """Numbers terms in the order in which they are first asked for."""

    def __missing__(self, term: bytes) -> int:
        self[term] = number = len(self)
        return number


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(values))


def _segment(number: int, doc_ids: list[int], terms: list[np.ndarray], known: _Numbers):
    """Index rows of one segment.  The empty term stands for all terms of a document."""
    sizes = np.array([len(x) for x in terms], np.int32)
    place = np.repeat(np.arange(len(terms)), sizes)
    keys, counts = np.unique(np.concatenate(terms) * len(terms) + place, return_counts=True)
    held = np.bincount(keys // len(terms), minlength=len(known))
    docs = np.r_[np.arange(len(terms)), keys % len(terms)].astype(np.int32)
    lists = np.r_[len(terms), held]
    ids = _lists(np.array(doc_ids, np.int64), np.r_[len(terms), np.zeros(len(known), np.int64)])
    return pa.record_batch([
        pa.array(np.full(len(lists), number)), pa.array([b"", *known], pa.binary()).cast(pa.string()),
        _lists(docs, lists), _lists(np.r_[sizes, counts].astype(np.int32), lists), ids],
        schema=_INDEX)


def write_index(docs: DataFrame, path: str) -> None:
    """Write the posting lists of ``docs(doc_id, text)`` as a Parquet dataset under ``path``.

    Each row holds one term's list in one segment: the documents' places in the segment and the
    term's count in each.  Documents without terms or without an id are left out, so an empty
    table gives an empty index.  Rows that repeat an id are documents of their own.  Other
    columns are ignored.
    """
    def build(batches):
        number = TaskContext.get().partitionId() << 32
        doc_ids, terms, known, size = [], [], _Numbers(), 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                own = document_terms(text.as_py())
                if own:
                    doc_ids.append(doc_id.as_py())
                    terms.append(np.fromiter(map(known.__getitem__, own), np.int64, len(own)))
                    size += len(own)
                if size >= SEGMENT_TERMS:
                    yield _segment(number, doc_ids, terms, known)
                    number, doc_ids, terms, known, size = number + 1, [], [], _Numbers(), 0
        if terms:
            yield _segment(number, doc_ids, terms, known)

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows.mapInArrow(build, INDEX_SCHEMA).write.option("compression", "zstd").parquet(path)


class Segment:
    """The posting lists of one segment, with the share that a term has in a document's score."""

    def __init__(self, lists: pa.Table, n_docs: int, n_terms: int):
        names = lists["term"].to_pylist()
        ends = np.cumsum(lists["docs"].combine_chunks().value_lengths().to_numpy())
        docs = lists["docs"].combine_chunks().flatten().to_numpy()
        counts = lists["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        self.doc_ids = lists["doc_ids"].combine_chunks().flatten().to_numpy()
        size = len(self.doc_ids)
        whole = names.index("")
        lengths = np.empty(size, np.int64)
        own = slice(ends[whole] - size, ends[whole])
        lengths[docs[own]] = counts[own]
        slowness = 50 + 50 * lengths * n_docs // n_terms
        share = 1_000_000_000 * counts // (1000 * counts + 20 * slowness[docs])
        self.short, self.long, rows = {}, {}, []
        for at, (name, end) in enumerate(zip(names, ends)):
            own = slice(ends[at - 1] if at else 0, end)
            if at == whole:
                continue
            if (own.stop - own.start) * LONG < size:
                self.short[name] = docs[own], share[own]
            else:
                self.long[name] = len(rows)
                rows.append(np.zeros(size, np.int32))
                rows[-1][docs[own]] = share[own]
        self.rows = np.array(rows, np.int32).reshape(-1, size)
        self.edges = np.arange(0, size, STRETCH)
        self.highest = np.maximum.reduceat(self.rows, self.edges, axis=1).astype(np.int64)

    def best(self, terms: list[tuple[str, int]], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents for weighted terms."""
        sums = np.zeros(len(self.doc_ids), np.int64)
        rows, weights = [], []
        for term, weight in terms:
            if term in self.long:
                rows.append(self.long[term])
                weights.append(weight)
            elif term in self.short:
                docs, share = self.short[term]
                sums[docs] += weight * share
        weights = np.array(weights, np.int64)
        most = np.maximum.reduceat(sums, self.edges) + weights @ self.highest[rows]
        top = np.sort(sums)[-k:]                    # no final score is below its document's sum
        least = max(1, top[0]) if len(top) == k else 1
        top, found, scores = np.zeros(k, np.int64), [], []
        for stretch in np.flatnonzero(most >= least):
            if most[stretch] < least:
                continue
            own = slice(stretch * STRETCH, (stretch + 1) * STRETCH)
            score = sums[own] + weights @ self.rows[rows, own]
            good = np.flatnonzero(score >= least)
            found.append(good + own.start)
            scores.append(score[good])
            top = np.partition(np.r_[top, score[good]], -k)[-k:]
            least = max(least, top[0])
        found, scores = np.concatenate([[], *found]).astype(int), np.concatenate([[], *scores])
        order = np.lexsort((self.doc_ids[found], -scores))[:k]
        return self.doc_ids[found[order]], scores[order].astype(np.int64)


def search(index: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents of an index for each of ``queries(item_id, text)``.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, the sum over a query's distinct
    terms of the term's weight (rare terms weigh more) times its share in the document (frequent
    there, in a short document).  Ties go to the smaller id; documents that share no
    term are no answers.  Rows that repeat an item are one query with all their terms; a
    query without terms has no answers.  An empty index or query table gives an empty result.
    """
    spark = index.sparkSession
    scratch = Scratch(spark, "search")
    asked = queries.select(F.col("item_id").cast("long").alias("item_id"),
                           F.explode(query_terms(F.col("text"))).alias("term")).distinct()
    wanted = asked.select("term").union(spark.range(1).select(F.lit("").alias("term"))).distinct()
    lists = scratch.keep(index.join(wanted, "term").select(index.columns), "lists")
    n_docs, n_terms = lists.where("term = ''").agg(
        F.sum(F.size("docs")), F.sum(F.expr("aggregate(counts, 0L, (n, x) -> n + x)"))).first()
    held = lists.groupBy("term").agg(F.sum(F.size("docs")).alias("held"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * (n_docs or 0) + 2) / (2.0 * F.col("held") + 1)))
    asked = scratch.keep(asked.join(held, "term").select("item_id", "term", weight.alias("weight")),
                         "asked")

    def answer(terms):
        def best(table: pa.Table) -> pa.Table:
            segment, out = Segment(table, n_docs, n_terms), [[], [], []]
            for item, own in terms.value.items():
                docs, scores = segment.best(own, k)
                for column, values in zip(out, (np.full(len(docs), item), docs, scores)):
                    column.append(values)
            return pa.table([pa.array(np.concatenate(x)) for x in out],
                            names=["item_id", "doc_id", "score"])

        return lists.groupBy("segment").applyInArrow(best, "item_id long, doc_id long, score long")

    found, blocks = [], 1 + asked.count() // QUERY_TERMS
    for block in range(blocks):  # each block of queries has a bounded number of terms
        terms = defaultdict(list)
        for row in asked.where(F.expr(f"pmod(xxhash64(item_id), {blocks}) = {block}")).collect():
            terms[row["item_id"]].append((row["term"], row["weight"]))
        if terms:
            found.append(answer(spark.sparkContext.broadcast(dict(terms))))
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return reduce(DataFrame.union, found).withColumn("rank", rank).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")
