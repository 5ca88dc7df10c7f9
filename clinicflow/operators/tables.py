"""Generic table operators: positional binding, padding, first-wins, pivots and merges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped to every executor instead of shuffled.
BROADCAST_ROW_LIMIT = 1_000_000


def bind_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename columns by position; an extract of another width is an error."""
    if len(df.columns) != len(names):
        raise ValueError(
            f"expected {len(names)} columns, found {len(df.columns)}: {df.columns}")
    return df.toDF(*names)


def ensure_columns(df: DataFrame, names: Sequence[str], fill=0) -> DataFrame:
    """Add each absent column as the constant ``fill``; present columns are untouched."""
    missing = {n: F.lit(fill) for n in names if n not in df.columns}
    return df.withColumns(missing) if missing else df


def keep_first(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One row per key: the row with the smallest ``order`` value wins.

    Rows equal in ``order`` must be copies of each other, as in a sheet whose row
    number identifies the row.  A null key is a key of its own.
    """
    others = [c for c in df.columns if c not in keys and c != order]
    first = F.min(F.struct(F.col(order).alias(order), *[F.col(c) for c in others]))
    return (df.groupBy(*keys).agg(first.alias("_first"))
              .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in others],
                      F.col(f"_first.{order}").alias(order)))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast after checking its row count; larger inputs shuffle."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def _column_name(value: str) -> str:
    return value.lower().replace(" ", "_")


def pivot_counts(df: DataFrame, keys: Sequence[str], column: str, values: Sequence[str],
                 where: Column | None = None, names: Sequence[str] | None = None) -> DataFrame:
    """Count rows per group and pivot value, for a fixed list of values.

    A group appears when it has at least one qualifying row (``where``, if given)
    with a non-null ``column``; absent values count 0 and unknown values make the
    group present without counting anywhere.
    """
    names = list(names or [_column_name(v) for v in values])
    rows = df.where(F.col(column).isNotNull())
    if where is not None:
        rows = rows.where(where)
    return rows.groupBy(*keys).agg(
        *[F.count_if(F.col(column) == v).alias(n) for v, n in zip(values, names)])


def pivot_sums(df: DataFrame, keys: Sequence[str], column: str, values: Sequence[str],
               measure: str, names: Sequence[str] | None = None) -> DataFrame:
    """Sum ``measure`` per group and pivot value; nulls are skipped and no value sums to 0."""
    names = list(names or [_column_name(v) for v in values])
    rows = df.where(F.col(column).isNotNull())
    return rows.groupBy(*keys).agg(*[
        F.coalesce(F.sum(F.when(F.col(column) == v, F.col(measure))), F.lit(0)).cast("bigint")
        .alias(n) for v, n in zip(values, names)])


def merge_measures(base: DataFrame, tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Left-join measure tables onto a base table by its keys; missing groups stay null."""
    out = base
    for t in tables:
        out = out.join(t, list(keys), "left")
    return out
