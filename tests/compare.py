"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(folder: str, sql: str):
    """Run ``sql`` in DuckDB with every table of ``folder`` registered as a view."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in (_norm(v) for v in row))


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(df, folder: str, sql: str, check_columns: bool = True) -> None:
    """Assert that ``df`` and ``sql`` give the same multiset of rows (floats to 1e-9 relative)."""
    cols, want = duck(folder, sql)
    if check_columns:
        assert df.columns == cols, f"columns differ:\n{df.columns}\n{cols}"
    _same([tuple(r) for r in df.collect()], want)


def assert_same(got, want) -> None:
    """Assert that two DataFrames have the same columns and multiset of rows."""
    assert got.columns == want.columns
    _same([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def _same(got: list[tuple], want: list[tuple]) -> None:
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(a, b) for a, b in zip(g, w)), f"rows differ:\n{g}\n{w}"
