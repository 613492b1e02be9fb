"""Compare a Spark result with the rows of its DuckDB statement, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "customer_sales", "staff_sales", "ledger_entries", "projects", "project_billings", "sheet_rows",
    "dept_matrix", "plan_terms", "plan_nodes", "node_sources", "billing_balances", "interest_rates", "stock_levels", "alloc_ratios",
]


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return float(v) if v != v.to_integral_value() else int(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "nan" or b == "nan":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same(df, root: str, sql: str, rel: float = 1e-9) -> int:
    """Spark rows equal DuckDB rows by column name; floats compare with a tolerance."""
    names, expected = duck_rows(root, sql)
    assert [c.lower() for c in df.columns] == [n.lower() for n in names], (df.columns, names)
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    want = [tuple(_norm(x) for x in r) for r in expected]
    assert len(got) == len(want), (len(got), len(want))
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert all(_close(a, b, rel) for a, b in zip(g, w)), (g, w)
    return len(got)
