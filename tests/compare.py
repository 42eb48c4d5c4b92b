"""Order-free comparison of query results with a numeric tolerance."""

from __future__ import annotations

import datetime
import math
from decimal import Decimal

import duckdb

TABLES = ("purchases", "purchase_prices", "retail_sales", "vendor_invoice")


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{round(v, 4):.4f}"))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    return a == b


def rows_match(left: list[tuple], right: list[tuple]) -> tuple[bool, str]:
    """True when both lists hold the same rows in any order (numbers within 1e-6)."""
    left = sorted((tuple(_norm(v) for v in r) for r in left), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in right), key=_key)
    if len(left) != len(right):
        return False, f"{len(left)} rows against {len(right)}"
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return False, f"first difference: {a} != {b}"
    return True, ""


def duckdb_rows(folder: str, sql: str, columns: list[str]) -> list[tuple]:
    """Run ``sql`` over views of the four tables in ``folder``; select ``columns``."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    data = rel.fetchall()
    index = {n.lower(): i for i, n in enumerate(names)}
    return [tuple(r[index[c.lower()]] for c in columns) for r in data]
