"""Comparing a Spark job's rows with the rows of its result SQL run by DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for file in sorted(os.listdir(data_dir)):
        name, kind = os.path.splitext(file)
        if kind == ".parquet":
            con.execute(f"create view {name} as select * from read_parquet('{os.path.join(data_dir, file)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def normalised(rows, cols_from, cols_to):
    idx = [cols_from.index(c) for c in cols_to]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rows)


def assert_same_rows(df, data_dir: str, sql: str, ignore: tuple[str, ...] = ()):
    """The Spark rows of ``df`` equal, as a multiset, the rows of ``sql`` over ``data_dir``."""
    cols = [c for c in df.columns if c not in ignore]
    got_rows = [tuple(r[c] for c in cols) for r in df.collect()]
    sql_cols, sql_rows = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in sql_cols if c.lower() not in ignore] == [c.lower() for c in cols], (sql_cols, cols)
    lower = [c.lower() for c in sql_cols]
    got = normalised(got_rows, cols, cols)
    want = normalised(sql_rows, lower, [c.lower() for c in cols])
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
