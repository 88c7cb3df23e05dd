"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

TABLES = ("portfolio", "portfolio_prev", "issues", "restruct", "applications", "product_category")


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _key(row):
    def part(x):
        if isinstance(x, float):
            return (False, f"{x:.4e}")
        return (x is None, str(x))
    return tuple(part(x) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(df, sql: str, folder: str, columns: list[str] | None = None):
    """The Spark DataFrame holds the same multiset of rows as the SQL result."""
    cols, expected = duckdb_rows(sql, folder)
    use = columns or cols
    idx = [cols.index(c) for c in use]
    expected = normalise([tuple(r[i] for i in idx) for r in expected])
    actual = normalise([tuple(r[c] for c in use) for r in df.select(*use).collect()])
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    for a, e in zip(actual, expected):
        assert _close(a, e), f"row differs:\n spark {a}\n duckdb {e}"


def _close(a, e) -> bool:
    if len(a) != len(e):
        return False
    for x, y in zip(a, e):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True
