"""Exact search for the vectors with the highest inner products, as a Voronoi join.

With one more component that evens out their lengths, the highest inner products become the
smallest distances.  Queries and vectors are then grouped by their nearest pivot.  From a
few figures per group follows how far a query's answers can lie, and so which vectors each
group of queries needs: those in a ring around their own pivot.  Only these are sent to the
group, in parts of bounded size, and the parts' answers are merged.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.llm.scratch import Scratch

#: Pivots; queries and vectors that meet in one task.
PIVOTS, QUERIES, VECTORS = 64, 1024, 16_384

CELL_SCHEMA = "vec_id long, vector binary, cell int, far double, query_cell int, query_far double"
_CELLS = pa.schema([
    ("vec_id", pa.int64()), ("vector", pa.binary()), ("cell", pa.int32()), ("far", pa.float64()),
    ("query_cell", pa.int32()), ("query_far", pa.float64())])


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (rows**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * rows @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _cells(vectors: DataFrame, pivots: np.ndarray, longest: float) -> DataFrame:
    """Nearest pivot of every vector, and of every query, which lacks the added component."""
    def assign(batches):
        for batch in batches:
            rows = np.zeros((batch.num_rows, pivots.shape[1]))
            for row, own in zip(rows, batch.column(1).to_pylist()):
                row[: len(own)] = own
            added = np.sqrt(np.maximum(longest - (rows**2).sum(axis=1), 0))
            queries = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            found = []
            for last in (added, 0):
                rows[:, -1] = last
                far = _distances(rows, pivots)
                found += [far.argmin(axis=1).astype(np.int32), far.min(axis=1)]
            yield pa.record_batch([
                batch.column(0), pa.array([row[:-1].tobytes() for row in rows], pa.binary()),
                *map(pa.array, found[:2]), *(pa.array(x, mask=~queries) for x in found[2:])],
                schema=_CELLS)

    return vectors.mapInArrow(assign, CELL_SCHEMA)


def _rings(cells: DataFrame, pivots: np.ndarray, k: int) -> tuple[list[tuple], list[tuple]]:
    """The group of each query cell, and the ring around each pivot that a group needs.

    An answer of a query lies no farther than the k-th nearest of any known vectors; one more
    is counted because the query's own row is no answer.
    """
    near = F.row_number().over(Window.partitionBy("cell").orderBy("far"))
    known = cells.select("cell", "far").withColumn("n", near).where(F.col("n") <= k + 1)
    known = np.array([(r["cell"], r["far"]) for r in known.collect()]).reshape(-1, 2)
    queries = cells.where("query_cell is not null").groupBy("query_cell").agg(
        F.count("*").alias("n"), F.max("query_far").alias("far")).collect()
    apart = _distances(pivots, pivots)
    group, size, out = 0, 0, []
    blocks, rings = defaultdict(int), defaultdict(lambda: [np.inf, -np.inf])
    for row in sorted(queries, key=lambda r: apart[0, r["query_cell"]]):
        if size and size + row["n"] > QUERIES:
            group, size = group + 1, 0
        size += row["n"]
        blocks[group] = -(-size // QUERIES)
        cell, far = row["query_cell"], row["far"]
        reach = np.sort(apart[cell, known[:, 0].astype(int)] + known[:, 1]) + far
        reach = reach[k] if len(reach) > k else np.inf
        slack = 1e-6 * (1 + far + apart[cell].max())
        for other in range(len(pivots)):
            ring = rings[group, other]
            ring[0] = min(ring[0], apart[cell, other] - far - reach - slack)
            ring[1] = max(ring[1], apart[cell, other] + far + reach + slack)
        out.append((cell, group))
    return [(cell, group, blocks[group]) for cell, group in out], [
        (other, group, blocks[group], *map(float, ring)) for (group, other), ring in rings.items()]


def _solve(k: int):
    """Best ``k`` of the vectors in one part for each query of one block."""
    def solve(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy()
        rows = np.frombuffer(b"".join(table["vector"].to_pylist())).reshape(len(ids), -1)
        asks = table["asks"].to_numpy(zero_copy_only=False).astype(bool)
        order = np.argsort(ids[~asks], kind="stable")
        own, vectors = ids[~asks][order], rows[~asks][order]
        found = []
        for at in range(0, int(asks.sum()), 128):
            queries = ids[asks][at: at + 128]
            scores = rows[asks][at: at + 128] @ vectors.T
            for query, score in zip(queries, scores):
                score[own == query] = -np.inf
                least = np.partition(score, -k)[-k] if len(score) > k else -np.inf
                best = np.flatnonzero((score >= least) & (score > -np.inf))
                best = best[np.argsort(-score[best], kind="stable")[:k]]
                found.append((np.full(len(best), query), own[best], score[best].astype(np.int64)))
        columns = zip(*found) if found else [[np.empty(0, np.int64)]] * 3
        return pa.table([pa.array(np.concatenate(x)) for x in columns],
                        names=["query_id", "vec_id", "score"])

    return solve


def nearest_by_inner_product(vectors: DataFrame, is_query: Column, k: int = 5,
                             scale: int = 256) -> DataFrame:
    """The ``k`` highest integer inner products of each query among ``vectors(vec_id, embedding)``.

    Components count as ``floor(scale * x)``.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller id, and a query's own id is no answer.  Rows without an id,
    and vectors that are null or hold a null or non-finite component, take no part.  Rows that
    repeat an id are one vector, the smallest of theirs.  A shorter vector counts as filled up with
    zeros.  Scores are exact up to 2 to the power 53.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "nearest")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where("vec_id is not null").where(finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding", is_query.alias("asks"))
    rows = rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"),
                                      F.max("asks").alias("asks"))
    rows = scratch.keep(rows.select("vec_id", whole.alias("vector"), "asks"), "rows")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    total = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(square)).first()
    picked = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("vector").collect()
    pivots = np.zeros((max(1, len(picked)), (total[1] or 0) + 1))
    for row, own in zip(pivots, picked):
        row[: len(own[0])] = own[0]
    pivots[:, -1] = np.sqrt(np.maximum((total[2] or 0) - (pivots**2).sum(axis=1), 0))
    cells = scratch.keep(_cells(rows, pivots, total[2] or 0), "cells")

    groups, rings = _rings(cells, pivots, k)
    parts = 1 + total[0] // VECTORS
    groups = F.broadcast(spark.createDataFrame(groups, "query_cell int, group int, blocks int"))
    rings = F.broadcast(spark.createDataFrame(
        rings, "cell int, group int, blocks int, least double, most double"))
    asked = cells.join(groups, "query_cell").select(
        "vec_id", "vector", "group", F.expr("int(pmod(xxhash64(vec_id), blocks))").alias("block"),
        F.explode(F.expr(f"sequence(0, {parts} - 1)")).alias("part"), F.lit(True).alias("asks"))
    needed = cells.join(rings, "cell").where("far between least and most").select(
        "vec_id", "vector", "group", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"),
        F.expr(f"int(pmod(xxhash64(vec_id, 1), {parts}))").alias("part"), F.lit(False).alias("asks"))
    found = asked.union(needed).groupBy("group", "block", "part").applyInArrow(
        _solve(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
