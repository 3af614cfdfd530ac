"""Compare a job's Spark result with its DuckDB reference statement."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RAW_TABLES = ("customers", "products", "shop_orders", "order_items", "payments", "shipping", "reviews")


def duckdb_connection(raw_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{raw_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time(0) else v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, float) else f"{v:.6f}") for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except (TypeError, ValueError):
            return False
    return a == b


def compare(spark_rows, columns, con, sql, tol=1e-9):
    """Return a list of differences (empty when the results agree as multisets)."""
    ref = con.execute(sql)
    ref_cols = [d[0] for d in ref.description]
    ref_rows = [tuple(_norm(v) for v in r) for r in ref.fetchall()]
    problems = []
    if [c.lower() for c in ref_cols] != [c.lower() for c in columns]:
        problems.append(f"columns differ: spark {columns} reference {ref_cols}")
        return problems
    got = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    exp = sorted(ref_rows, key=_key)
    if len(got) != len(exp):
        problems.append(f"row count spark {len(got)} reference {len(exp)}")
    for g, e in zip(got, exp):
        if not all(_close(a, b, tol) for a, b in zip(g, e)):
            problems.append(f"spark {g} != reference {e}")
            if len(problems) > 5:
                break
    return problems
