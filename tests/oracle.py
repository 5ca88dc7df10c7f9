"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``tables_dir``."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def spark_rows(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(_norm(v) for v in r) for r in df.collect())


def sql_rows(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, Counter(tuple(_norm(v) for v in r) for r in cur.fetchall())


def diff(df, con, sql: str, ignore_columns: tuple[str, ...] = ()) -> str | None:
    """None when equal as multisets with equal column names, else a short report."""
    s_names, s_rows = spark_rows(df)
    q_names, q_rows = sql_rows(con, sql)
    if [n.lower() for n in s_names] != [n.lower() for n in q_names]:
        return f"columns differ:\n spark {s_names}\n sql   {q_names}"
    if ignore_columns:
        keep = [i for i, n in enumerate(s_names) if n not in ignore_columns]
        s_rows = Counter(tuple(r[i] for i in keep) for r in s_rows.elements())
        q_rows = Counter(tuple(r[i] for i in keep) for r in q_rows.elements())
    if s_rows == q_rows:
        return None
    only_s = list((s_rows - q_rows).elements())[:5]
    only_q = list((q_rows - s_rows).elements())[:5]
    return (f"rows differ: spark {sum(s_rows.values())}, sql {sum(q_rows.values())}\n"
            f" only spark: {only_s}\n only sql: {only_q}")


def positions_by_key(rows, names, keys, position) -> dict:
    """Map each distinct key tuple to the sorted positions its rows take."""
    idx = [names.index(k) for k in keys]
    pos = names.index(position)
    out: dict = {}
    for r in rows:
        out.setdefault(tuple(r[i] for i in idx), []).append(r[pos])
    return {k: sorted(v) for k, v in out.items()}
