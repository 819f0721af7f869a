"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(base_dir: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df, base_dir: str, sql: str, max_report: int = 5):
    """Return (ok, message) comparing rows as a multiset (order ignored)."""
    got_cols = spark_df.columns
    got = rows_of(tuple(r) for r in spark_df.collect())
    con = duck(base_dir)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    want = rows_of(res.fetchall())
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        return False, f"columns differ: spark {got_cols} vs sql {cols}"
    if got == want:
        return True, f"{len(got)} rows equal"
    gs, ws = set(got), set(want)
    only_g = [r for r in got if r not in ws][:max_report]
    only_w = [r for r in want if r not in gs][:max_report]
    return False, f"spark {len(got)} rows, sql {len(want)} rows; only spark: {only_g}; only sql: {only_w}"
