"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.scratch import Scratch


def components(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``(id, component)`` for every id in ``edges(a, b)``; a component is its smallest id.

    Each round hangs every vertex's larger neighbours, then the smaller ones, under the
    smallest id it knows, which shortens paths until every vertex points at its root.  Rounds
    grow with the logarithm of the longest path.  Edges stay distributed throughout.
    """
    now = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now = scratch.keep(now.where("a <> b").distinct(), f"{name}-0")
    mark, step = None, 0
    while True:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"),
                                                            F.col("root").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").where("b <> root").select("b", "root").union(least)
        step += 1
        now = scratch.keep(small.toDF("a", "b").distinct(), f"{name}-{step}")
        old, mark = mark, now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        scratch.drop(f"{name}-{step - 1}")
        if mark == old:
            return now.toDF("id", "component").union(
                now.select("b", F.col("b").alias("root")).distinct())
