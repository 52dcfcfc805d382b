"""Compare a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["subject_lines", "mail_files", "mail_folders", "documents", "labels"]


def duck(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, tables_dir: str, digits: int = 6) -> int:
    """Same columns and the same multiset of rows, floats rounded."""
    cols, got = rows_of(df)
    dcols, want = duck(sql, tables_dir)
    assert cols == dcols, (cols, dcols)
    g = Counter(tuple(_norm(v, digits) for v in r) for r in got)
    w = Counter(tuple(_norm(v, digits) for v in r) for r in want)
    missing = list((w - g).items())[:5]
    extra = list((g - w).items())[:5]
    assert g == w, f"missing {missing} extra {extra} ({len(got)} vs {len(want)} rows)"
    return len(got)
