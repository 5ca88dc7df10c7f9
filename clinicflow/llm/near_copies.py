"""Near-duplicate documents: those that share three quarters of their five-word shingles.

Documents with equal shingle sets count as one.  The others are searched with trees of
shared minwise tokens: a node holds the documents that agree on the tokens along its path,
a node with few documents is compared exhaustively on short signatures, and a larger one
branches again on further tokens.  Each of the ten trees chooses its own tokens at every level,
so a pair of similarity 0.75 shares no node in at most two of a million cases, however large
its nodes are.  Documents that look alike form loose clusters, and within each cluster the full
shingle sets decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.components import components
from clinicflow.llm.scratch import Scratch
from clinicflow.llm.shingles import shingle_set

#: Shared shingles in per cent of all shingles of two documents that link them.
SIMILARITY = 75
#: Minwise tokens in a signature; branches of the first level of trees, and of deeper nodes.
SIGNATURE, ROOTS, BRANCHES = 64, 10, 4
#: Levels after which a node that is still large is compared in blocks.
LEVELS = 4
#: Documents, and shingles, compared at once in one task.
NODE_DOCUMENTS, NODE_SHINGLES = 4096, 2_000_000
#: Share of equal signature tokens from which documents are compared in full; a pair of
#: similarity 0.75 falls below it by chance about twice in a million.
LOOSE = 0.5

_SEEDS = np.random.default_rng(7).integers(1, 1 << 63, (2, SIGNATURE, 1), np.uint64)
_SEEDS[0] |= np.uint64(1)

_SKETCHES = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()),
                       ("set_id", pa.binary()), ("signature", pa.binary())])
SKETCH_SCHEMA = "doc_id long, n_shingles long, set_id binary, signature binary"


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of the set under each of ``SIGNATURE`` hash functions."""
    out = np.full(SIGNATURE, 0xFFFFFFFF, np.uint64)
    for at in range(0, len(shingles), 1 << 14):
        hashes = (shingles[at: at + (1 << 14)] * _SEEDS[0] + _SEEDS[1]) >> np.uint64(32)
        np.minimum(out, hashes.min(axis=1), out=out)
    return out.astype("<u4")


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            own = shingle_set(text.as_py())
            rows.append((doc_id.as_py(), len(own),
                         hashlib.blake2b(own.tobytes(), digest_size=16).digest(),
                         signature(own).tobytes()))
        if rows:
            yield pa.record_batch([pa.array(v, f.type) for v, f in zip(zip(*rows), _SKETCHES)],
                                  schema=_SKETCHES)


class Forest:
    """Local groups of documents, and the links that joined them."""

    def __init__(self, n: int):
        self.group, self.links = np.arange(n), []

    def join(self, one: int, others: np.ndarray) -> None:
        """Link ``one`` with ``others``, once for each group that is not yet its own."""
        groups, first = np.unique(self.group[others], return_index=True)
        new = groups != self.group[one]
        self.links += [(one, int(x)) for x in others[first[new]]]
        self.group[np.isin(self.group, groups[new])] = self.group[one]


def alike(signatures: list[bytes]) -> list[tuple[int, int]]:
    """Links that hold together the documents whose signatures agree loosely."""
    rows = np.frombuffer(b"".join(signatures), "<u4").reshape(-1, SIGNATURE)
    forest = Forest(len(rows))
    for at in range(len(rows) - 1):
        rest = at + 1 + np.flatnonzero(forest.group[at + 1:] != forest.group[at])
        if len(rest):
            same = (rows[rest] == rows[at]).mean(axis=1)
            forest.join(at, rest[same >= LOOSE])
    return forest.links


def linked(texts: list[str]) -> list[tuple[int, int]]:
    """Links that hold together the documents whose full shingle sets are near copies."""
    sets = [shingle_set(x) for x in texts]
    sizes = np.array([len(x) for x in sets])
    forest = Forest(len(sets))
    _, shared, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    ends = np.cumsum(counts)                      # documents of each shingle, one after another
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(shared, kind="stable")]
    own_ends = np.cumsum(sizes)
    for at in range(len(sets) - 1):
        own = shared[own_ends[at] - sizes[at]: own_ends[at]]
        own = own[counts[own] > 1]
        n = counts[own]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        both = np.bincount(holders[np.repeat(ends[own] - n, n) + within], minlength=len(sets))
        near = 100 * both >= SIMILARITY * (sizes + sizes[at] - both)
        near[: at + 1] = False
        forest.join(at, np.flatnonzero(near))
    return forest.links


def _links_by_group(members: DataFrame, value: str, find: Callable) -> DataFrame:
    """Apply ``find`` to the documents of each (group, part) and return linked ids."""
    def search(batches):
        key, ids, values = None, [], []

        def links():
            found = find(values) if len(ids) > 1 else []
            pairs = np.array([(ids[a], ids[b]) for a, b in found], np.int64).reshape(-1, 2)
            return pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])],
                                   names=["a", "b"])

        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if row[:2] != key:
                    if len(ids) > 1:
                        yield links()
                    key, ids, values = row[:2], [], []
                ids.append(row[2])
                values.append(row[3])
        yield links()

    rows = members.select("node", "part", "id", value)
    return rows.repartition("node", "part").sortWithinPartitions("node", "part").mapInArrow(
        search, "a long, b long")


def _in_parts(members: DataFrame, parts: str) -> DataFrame:
    """Deal each node's documents into ``parts`` blocks and send them to every pair of blocks,
    so that any two documents of the node meet in some part and no part is large."""
    block = F.expr(f"pmod(xxhash64(id), {parts})")
    other = F.explode(F.expr(f"sequence(0L, {parts} - 1)"))
    pairs = members.withColumn("own", block).withColumn("other", other)
    return pairs.withColumn("part", F.expr(
        f"least(own, other) * {parts} + greatest(own, other)")).drop("own", "other")


def _small_nodes(tokens: DataFrame, scratch: Scratch) -> DataFrame:
    """Branch until nodes are small: ``(node, part, id)`` of every node to compare."""
    def branch(members: DataFrame, level: int, picks: str) -> DataFrame:
        below = members.select("id", "node", "tree", F.explode(F.expr(picks)).alias("token"),
                               "signature")
        tree = "tree" if level else "token"
        return below.select(F.xxhash64("node", F.lit(level), "token", F.get(
            "signature", F.col("token"))).alias("node"), F.col(tree).alias("tree"), "id")

    whole = tokens.withColumns({"node": F.lit(0).cast("long"), "tree": F.lit(0)})
    nodes = branch(whole, 0, f"sequence(0, {ROOTS - 1})")
    found = []
    for level in range(1, LEVELS + 1):
        nodes = scratch.keep(nodes, f"nodes-{level}")
        sizes = nodes.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
        sized = nodes.join(sizes, "node")
        small = sized if level == LEVELS else sized.where(F.col("n") <= NODE_DOCUMENTS)
        found.append(small)
        if level == LEVELS or sizes.where(F.col("n") > NODE_DOCUMENTS).isEmpty():
            break
        large = sized.where(F.col("n") > NODE_DOCUMENTS).select("node", "tree", "id")
        # No token repeats along a path, and these steps leave trees few tokens in common.
        picks = (f"transform(sequence(0, {BRANCHES - 1}), i -> {ROOTS} + "
                 f"(3 * tree + 17 * {level - 1} + 7 * i) % {SIGNATURE - ROOTS})")
        nodes = branch(large.join(tokens, "id"), level, picks)
    every = reduce(DataFrame.union, found)
    parts = f"(1 + (n - 1) div {NODE_DOCUMENTS})"
    return _in_parts(every, parts).select("node", "part", "id")


def near_copies(docs: DataFrame) -> DataFrame:
    """One row per document with the group of near copies it belongs to.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that links lead to)
    and ``kept`` (this document stands for its group).  Documents without words are linked
    with nothing.  A row without an id is never linked and always kept; rows that repeat an
    id count as one document.  Other columns are ignored.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near-copies")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = scratch.keep(texts.mapInArrow(_sketch, SKETCH_SCHEMA), "sketches")
    known = sketches.where("n_shingles > 0 and doc_id is not null")
    sets = scratch.keep(known.groupBy("set_id").agg(
        F.min("doc_id").alias("id"), F.max("n_shingles").alias("n_shingles"),
        F.max("signature").alias("signature")), "sets")

    words = F.expr(f"transform(sequence(0, {SIGNATURE - 1}), "
                   "i -> substring(signature, 4 * i + 1, 4))")
    nodes = _small_nodes(sets.select("id", words.alias("signature")), scratch)
    loose = _links_by_group(nodes.join(sets.select("id", "signature"), "id"), "signature", alike)
    clusters = components(loose, scratch, "clusters").withColumnRenamed("component", "node")

    members = scratch.keep(clusters.join(sets.select("id", "n_shingles"), "id"), "members")
    sizes = members.groupBy("node").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    parts = (f"(1 + greatest((n - 1) div {NODE_DOCUMENTS}, (size - 1) div {NODE_SHINGLES}))")
    members = _in_parts(members.drop("n_shingles").join(sizes, "node"), parts)
    texts = texts.withColumnRenamed("doc_id", "id")
    members = members.hint("merge")  # members grow with the corpus; no task holds them all
    links = _links_by_group(members.join(texts, "id"), "text", linked)
    groups = components(links, scratch, "groups")

    roots = sets.select("set_id", "id").join(groups, "id", "left").select(
        "set_id", F.coalesce("component", "id").alias("component_id"))
    rows = sketches.select("doc_id", "n_shingles", F.when(
        F.expr("n_shingles > 0 and doc_id is not null"), F.col("set_id")).alias("set_id"))
    joined = rows.where("set_id is not null").join(roots, "set_id").select(
        "doc_id", "n_shingles", "component_id")
    alone = rows.where("set_id is null").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return joined.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
